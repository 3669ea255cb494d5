"""Declared schemas, readers and writers for the lending book's tables."""
