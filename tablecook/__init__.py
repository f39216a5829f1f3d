"""Metadata-driven extraction, transformation ("cooking") and publishing of tables on Apache Spark."""

__version__ = "0.1.0"
