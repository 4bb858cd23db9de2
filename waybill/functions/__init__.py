"""Column expressions: payload text, extraction rules, landing-line checks, encoders."""
