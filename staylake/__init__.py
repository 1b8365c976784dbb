"""A Spark warehouse for short-stay rentals: histories, facts and marts from monthly extracts."""

__version__ = "0.1.0"
