"""Column functions: calendar attributes, money ratios, text and JSON helpers."""
