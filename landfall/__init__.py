"""Load, check and analyse a star schema of border arrivals with PySpark."""

__version__ = "0.1.0"
