"""Column expressions: text splitting, strict parsing, hashing, time and JSON helpers."""
