"""Joins, sorts and aggregations that keep partitions balanced under key skew.

These are the building blocks for the operators and contain no model or transaction logic.
"""
