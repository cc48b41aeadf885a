"""Readers, parsers and writers for station tables, readings and response pages."""
