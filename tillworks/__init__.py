"""Tillworks: load, validate and analyse e-commerce data with Spark."""

__version__ = "0.1.0"
