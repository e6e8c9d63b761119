"""Inputs and outputs at the edges: collection tables, archive files and their
parsing, legacy JSON records and their export."""
