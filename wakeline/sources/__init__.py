"""Readers with declared types, snapshot tables, point-layer files and the work folder."""
