"""Lifecycle management for card-fraud classifiers on Spark: prepare, train, gate, score and monitor."""

__version__ = "0.1.0"
