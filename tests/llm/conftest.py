"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def no_python_workers(spark, monkeypatch):
    """Fail any Spark task that needs a Python worker."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
