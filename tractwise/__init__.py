"""Tractwise: train and evaluate binary classifiers from raw tract and state tables on Spark."""

__version__ = "0.1.0"
