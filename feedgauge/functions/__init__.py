"""Column expressions shared by the operators: timestamp arithmetic, ratios and message formatting."""
