"""Bank-statement reconciliation, fee audits and financial reporting on Apache Spark."""

__version__ = "0.1.0"
