"""Profiling, feature engineering, amount estimation and fraud detection for card transactions."""

__version__ = "0.1.0"
