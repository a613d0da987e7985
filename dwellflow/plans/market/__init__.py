"""Dashboards and price statistics over the stored ads."""
