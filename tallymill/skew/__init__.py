"""Diagnose skewed joins and verify that salting rebalances them without changing their results."""
