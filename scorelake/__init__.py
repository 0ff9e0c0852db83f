"""Analytics for a multiple-choice test platform, built on Spark."""

__version__ = "0.1.0"
