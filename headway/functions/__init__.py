"""Column expressions: calendar, names, display formatting and hour profiles."""
