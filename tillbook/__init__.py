"""Turn messy transaction feeds into bronze, silver and gold tables on Apache Spark."""

__version__ = "0.1.0"
