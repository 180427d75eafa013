"""Column expressions: decoding, time arithmetic and display text."""
