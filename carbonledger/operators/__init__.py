"""Relational operators of the warehouse: cleaning, staff, routes, scoring, star schema."""
