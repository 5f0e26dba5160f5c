"""Starwright: build, validate and analyse data warehouses with PySpark."""

__version__ = "0.2.0"
