"""Cohort analytics and kidney-risk modelling on Spark DataFrames."""

__version__ = "0.1.0"
