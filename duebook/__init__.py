"""Loan-portfolio analytics on Spark: from a raw monthly delivery to anonymized risk scores."""

__version__ = "0.1.0"
