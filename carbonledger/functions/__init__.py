"""Column-level building blocks: text tests, time zones, geodesy, emission formulas."""
