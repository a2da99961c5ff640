"""Schemas, readers, input validation and writers."""
