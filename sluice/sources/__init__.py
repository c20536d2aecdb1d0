"""Readers and writers: landing zones, file formats, record parsing and schema inference."""
