"""Readers and writers: source extracts, CSV exports and the versioned table store."""
