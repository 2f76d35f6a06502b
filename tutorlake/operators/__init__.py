"""Reusable relational building blocks (top-k, bounded broadcast, salting, history)."""
