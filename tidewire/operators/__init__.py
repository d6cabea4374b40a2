"""Reusable DataFrame operators: size-checked broadcast and positional schema binding."""
