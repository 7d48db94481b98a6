"""Column expressions: cleaning rules, fingerprints and measures."""
