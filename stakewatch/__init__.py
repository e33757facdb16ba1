"""Stakewatch: Spark fraud analytics for betting site transactions."""

__version__ = "0.1.0"
