"""Domain-agnostic DataFrame operators that give exact results under heavy data skew."""
