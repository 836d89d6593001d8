"""Crawl tables, output storage, sinks and fetching."""
