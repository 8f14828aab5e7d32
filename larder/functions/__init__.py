"""Column expressions: business labels, validation, exact ratios, CSV parsing, seeded sampling."""
