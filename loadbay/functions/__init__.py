"""Column expressions: text, strict parsing, dates, keys and deterministic random values."""
