"""Column expressions that centralise the rules for rounding, null handling and text processing."""
