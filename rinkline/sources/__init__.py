"""Readers and writers for input tables, poll responses, saved web pages and output tables."""
