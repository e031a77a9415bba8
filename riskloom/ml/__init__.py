"""Scaling, dimensionality reduction, feature selection, classifiers and their evaluation."""
