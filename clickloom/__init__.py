"""Funnel, cohort and attribution analytics for a nested web-event export, built on PySpark."""

__version__ = "0.1.0"
