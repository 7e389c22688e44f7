"""Readers and writers: input tables, CSV exports, scratch space and restartable output tables."""
