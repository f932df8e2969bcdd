"""Equipment failure prediction from sensor readings using Apache Spark."""

__version__ = "0.1.0"
