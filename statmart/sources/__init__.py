"""Readers and writers: CSV, stored tables, landing folders and API answers."""
