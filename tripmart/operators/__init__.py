"""Generic DataFrame operators: column alignment, cleaning rules, period detection,
dense surrogate keys, size-checked broadcast lookups and integrity checks."""
