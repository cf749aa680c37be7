"""Classification and ranking metrics for evaluating scores."""
