"""Review sentiment and dish recommendations on Apache Spark."""

__version__ = "0.1.0"
