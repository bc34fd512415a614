"""PySpark DataFrame transformations and jobs for retail customer and purchase analytics."""

__version__ = "0.1.0"
