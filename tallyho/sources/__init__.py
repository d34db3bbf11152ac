"""Readers for raw line tables and text files, and result sinks."""
