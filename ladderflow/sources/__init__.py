"""Readers of landed tables and writers of derived ones."""
