"""Readers for the input tables, and parsers that turn landed files into typed rows."""
