"""Readers for crawl tables, feeds and export files, and writers for results."""
