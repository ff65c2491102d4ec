"""Column expressions for timestamps, CSV and JSON text, IP addresses and user agents."""
