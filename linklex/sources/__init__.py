"""Readers and writers for text files, link dumps, count files and stored tables."""
