"""Geospatial jobs: map layers, nearest-neighbour searches and market zones."""
