"""Reusable relational building blocks.

Each operator is a composition of DataFrame operations, chosen so that no
group, key or result is ever gathered into one task or onto the driver
unless its size is bounded by construction (a top-k, one row per partition).
"""
