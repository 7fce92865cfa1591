"""Reusable DataFrame operators: as-of lookups, fills, features and checks."""
