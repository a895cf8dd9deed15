"""Clickstream warehouse jobs for a web shop, written as PySpark DataFrame functions."""

__version__ = "0.1.0"
