"""KPI reporting on Spark: compute verified metrics and reports from a declarative model."""

__version__ = "0.1.0"
