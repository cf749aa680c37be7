"""Labelling, fold assignment, imputation and encoding to turn feature tables into model input."""
