"""rowmirror: keep analytics mirror tables in step with an operational
database from its change-data-capture log, on Apache Spark."""

__version__ = "0.1.0"
