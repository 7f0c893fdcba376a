"""Imputers, preprocessing, classifiers, scorers and hyperparameter search."""
