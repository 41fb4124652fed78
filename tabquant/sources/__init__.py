"""Readers and writers: raw quote lines, delimited files, keyed tables, documents."""
