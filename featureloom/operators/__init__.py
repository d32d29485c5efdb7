"""Entity-agnostic DataFrame transformations. Operators do not write tables."""
