"""Readers for the input tables and saved documents, and writers for the jobs' outputs."""
