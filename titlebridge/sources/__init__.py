"""Readers and writers: input tables, dump folders, tab-separated exports and the table store."""
