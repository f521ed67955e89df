"""Column helpers and small statistical functions."""
