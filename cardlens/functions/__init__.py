"""Column builders: strict number parsing, feature formulas, stable hashing."""
