"""Readers and writers: declared-schema table scans, text and XML file
folders, and the text reports the jobs publish."""
