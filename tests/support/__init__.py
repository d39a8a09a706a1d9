"""Test data generators, row-by-row reference models of the rules, and comparison helpers."""
