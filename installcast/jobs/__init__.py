"""Batch jobs that read input data and write tables to an output directory."""
