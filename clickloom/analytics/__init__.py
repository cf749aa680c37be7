"""Analyses of customer response to offers, used to guide feature and offer decisions."""
