"""Column expressions: cleansing rules, surrogate keys and gold labels."""
