"""Batch jobs that read input files and either write output files or update stored tables."""
