"""Data-quality profiles of any DataFrame, returned as tables.

`roster` applies them to the shifts. A *scope* is a named row filter; a profile computes
all of its scopes in a single scan.
"""
