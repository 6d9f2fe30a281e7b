"""Predictive models. Each uses a time-based split, training on Spark on earlier data only and scoring later data."""
