"""pagetables: turn a stored web crawl into clean, typed tables with Spark.

Subpackages:

* ``sources``: declared schemas and readers of the crawl tables, sinks and the
  shared output store, and bounded-concurrency fetching;
* ``functions``: scalar column helpers and the per-page HTML parsing used
  inside Arrow batch tasks;
* ``operators``: DataFrame -> DataFrame building blocks (extraction, keys and
  deduplication, attributes, curation, monitoring);
* ``plans``: jobs of (spark, tables_dir) that run operators over a crawl and
  store their outputs;
* ``streaming``: Structured Streaming versions of the incremental jobs.

``site`` holds site layouts as data.
"""
