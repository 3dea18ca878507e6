"""Readers and writers for folders of raw and cleaned tables."""
