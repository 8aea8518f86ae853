"""Readers, cleaners and parsers for the landed tables, and event sinks."""
