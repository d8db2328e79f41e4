"""Column expressions: date parsing, reporting periods and exact money arithmetic."""
