"""Column expressions for parsing raw cells, quoting SQL literals and assigning reason codes."""
