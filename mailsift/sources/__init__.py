"""Readers and writers: the archive, the inbox, the stop list, CSV and text files."""
