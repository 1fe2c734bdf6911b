"""Load, audit and report on hospital bed and quality feeds with Apache Spark."""

__version__ = "0.1.0"
