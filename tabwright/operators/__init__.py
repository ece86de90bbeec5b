"""Domain-agnostic DataFrame operators and fitted models that take column names as arguments."""
