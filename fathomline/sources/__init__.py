"""Readers of landed files and writers of clean tables, reports and archives."""
