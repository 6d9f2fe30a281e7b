"""Air-quality analytics on Spark: from landed provider responses to daily city marts."""

__version__ = "0.2.0"
