"""Readers and decoders that convert tables, files and vendor responses to typed rows."""
