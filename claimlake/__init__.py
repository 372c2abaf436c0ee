"""Spark jobs that turn insurance-claim event streams into tables, tasks and reports."""

__version__ = "0.1.0"
