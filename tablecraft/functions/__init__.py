"""Column expressions: field splitting and cleaning, flags, formats and labels."""
