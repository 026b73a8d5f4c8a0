"""Domain-agnostic DataFrame operators that tolerate skewed keys."""
