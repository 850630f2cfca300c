"""Readers and writers: tables, delivered JSON feed files and exports."""
