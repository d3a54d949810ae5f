"""Operators over the catalog: checks, writes, analytics and summaries."""
