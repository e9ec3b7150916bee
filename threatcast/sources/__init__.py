"""Readers and writers: raw logs, rating text, stored tables and result tables."""
