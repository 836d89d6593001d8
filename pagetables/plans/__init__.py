"""Jobs over a stored crawl: each takes (spark, tables_dir) and returns a DataFrame."""
