"""Column expressions, extraction rules and their SQL function equivalents."""
