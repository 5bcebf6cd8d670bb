"""DataFrame -> DataFrame operators: no I/O, no side effects."""
