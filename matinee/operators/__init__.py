"""General-purpose, domain-independent DataFrame operators.

All operators return exact results and keep task sizes bounded, even under heavy key skew.
"""
