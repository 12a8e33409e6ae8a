"""Query plan utilities: size estimates, materialization and scratch storage."""
