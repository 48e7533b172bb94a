"""Readers for raw catalogue tables, delivered text files and the ratings feed."""
