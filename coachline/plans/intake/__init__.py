"""Ingestion jobs for depot workbooks and correction feeds."""
