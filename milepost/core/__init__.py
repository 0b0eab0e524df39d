"""Domain-agnostic Spark utilities: storage, skew-safe joins and ranking."""
