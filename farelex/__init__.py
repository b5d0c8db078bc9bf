"""Trip earnings and word frequency analytics on Apache Spark."""

__version__ = "0.1.0"
