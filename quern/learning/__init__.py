"""Tabular ML components: profiling, feature engineering, splits, models, hyperparameter search and metrics."""
