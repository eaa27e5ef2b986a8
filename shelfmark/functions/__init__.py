"""Column expressions: field formats, keys and text handling."""
