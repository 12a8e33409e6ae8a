"""Reports on orders, products and sellers.

No column is assumed to be unique or non-null. Duplicate IDs in the products or sellers table match
an order multiple times, as in any join, unless a report documents how it deduplicates them.
"""
