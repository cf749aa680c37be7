"""Customer, offer and interaction features for candidates."""
