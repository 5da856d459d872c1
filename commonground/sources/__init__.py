"""Readers and writers: archive tables, raw dump lines, and result sinks."""
