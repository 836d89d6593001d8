"""DataFrame operators: extraction, keys, attributes, curation, monitoring."""
