"""Column expressions used by the refresh stages and reports."""
