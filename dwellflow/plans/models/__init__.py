"""Regressions, predictions and other fitted models of the market."""
