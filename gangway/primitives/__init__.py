"""Skew-resistant windows, joins and graph algorithms that stay parallel in the presence of hot keys.

These primitives are domain-agnostic. The operators are built from them and plain DataFrame calls.
"""
