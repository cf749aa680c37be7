"""Column expressions for parsing dirty values, time arithmetic, ratios and searching."""
