"""Relational operators composed from Spark's built-ins."""
