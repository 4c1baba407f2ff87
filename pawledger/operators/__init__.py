"""Domain-agnostic relational operators that tolerate data skew."""
