"""Readers for the comment tables, message streams and API dumps."""
