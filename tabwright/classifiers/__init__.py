"""Multiclass classifiers with a common interface for training, prediction with confidence scores, and persistence."""
