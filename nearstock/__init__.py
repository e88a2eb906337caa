"""Spark jobs for an online retailer's sales, returns and supply-chain analysis."""

__version__ = "0.1.0"
