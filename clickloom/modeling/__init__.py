"""Click model training and experiments."""
