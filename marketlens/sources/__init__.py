"""Readers that turn landed tables and raw provider replies into clean frames."""
