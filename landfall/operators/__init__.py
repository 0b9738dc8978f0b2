"""Domain-agnostic DataFrame operators that work on any star schema."""
