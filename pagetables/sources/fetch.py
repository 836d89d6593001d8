"""Fetching: turn a table of URLs into stored page fetches, with bounded concurrency.

The URL table is spread over ``p`` partitions and each task runs ``t``
request threads, with ``p * t <= max_in_flight``, so no more requests are in
flight at once however many executors the cluster has.  Each attempt becomes
one output row (failed attempts included, as in the stored crawl tables);
transport errors and throttling are retried per URL, not per job.

The transport is a parameter: any picklable callable taking the input row
(a dict) and returning ``(status, body, error)``.  ``HttpTransport`` speaks
HTTP(S) with certificate verification on.  Fetch output must be written
before it is used (Spark may recompute a stage, and a fetch has side
effects); keep speculative execution off for fetch jobs.
"""

from __future__ import annotations

import sys
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETRY_STATUSES = (429, 500, 502, 503, 504)
# Urls whose pages a task holds before it passes them on.
PASSED_ON = 64


class HttpTransport:
    """GET over HTTP(S) with the standard library; TLS certificates are verified."""

    def __init__(self, timeout: float = 30.0, user_agent: str = "pagetables-fetch"):
        self.timeout = timeout
        self.user_agent = user_agent

    def __call__(self, row: dict):
        import urllib.error
        import urllib.request

        req = urllib.request.Request(row["url"], headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", "replace")
                return resp.status, body, None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body, None
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}"


def _attempts(row: dict, transport, retries: int, backoff_s: float):
    out = []
    for attempt in range(retries + 1):
        started = time.time()
        status, body, error = transport(row)
        elapsed = int((time.time() - started) * 1000)
        out.append((attempt, status, body, error, elapsed, int(time.time() * 1_000_000)))
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < retries and backoff_s:
            time.sleep(backoff_s * (2**attempt))
    return out


def fetch_batches(batches, keep, transport, threads: int, retries: int, backoff_s: float):
    """Arrow batch function: fetch every row's url with ``threads`` threads."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for batch in (part.slice(start, PASSED_ON) for part in batches for start in range(0, part.num_rows, PASSED_ON)):
            rows = batch.to_pylist()
            results = list(pool.map(lambda r: _attempts(r, transport, retries, backoff_s), rows))
            cols = {name: [] for name in keep}
            extra = {k: [] for k in ("attempt", "status", "html", "error", "elapsed_ms", "fetched_at")}
            for row, attempts in zip(rows, results):
                for attempt, status, body, error, elapsed, fetched in attempts:
                    for name in keep:
                        cols[name].append(row[name])
                    extra["attempt"].append(attempt)
                    extra["status"].append(status)
                    extra["html"].append(body)
                    extra["error"].append(error)
                    extra["elapsed_ms"].append(elapsed)
                    extra["fetched_at"].append(fetched)
            arrays = [pa.array(cols[name], type=batch.schema.field(name).type) for name in keep]
            arrays += [
                pa.array(extra["attempt"], type=pa.int32()),
                pa.array(extra["status"], type=pa.int32()),
                pa.array(extra["html"], type=pa.string()),
                pa.array(extra["error"], type=pa.string()),
                pa.array(extra["elapsed_ms"], type=pa.int32()),
                pa.array(extra["fetched_at"], type=pa.timestamp("us", tz="UTC")),
            ]
            names = list(keep) + ["attempt", "status", "html", "error", "elapsed_ms", "fetched_at"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def fetch_pages(
    urls: DataFrame,
    transport=None,
    max_in_flight: int = 10,
    threads_per_task: int = 5,
    retries: int = 2,
    backoff_s: float = 1.0,
) -> DataFrame:
    """Fetch every ``url`` of ``urls``; one row per attempt with the input columns.

    Adds attempt, status, html, error, elapsed_ms, fetched_at and a
    ``fetch_id`` derived from url, attempt and time.  At most
    ``max_in_flight`` requests run at once.
    """
    transport = transport or HttpTransport()
    threads = max(1, min(threads_per_task, max_in_flight))
    partitions = max(1, max_in_flight // threads)
    keep = list(urls.columns)
    out = T.StructType(
        [urls.schema[c] for c in keep]
        + [
            T.StructField("attempt", T.IntegerType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("html", T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("elapsed_ms", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    )
    run = fetch_batches

    def task(batches):
        return run(batches, keep, transport, threads, retries, backoff_s)

    fetched = urls.repartition(partitions).mapInArrow(task, out)
    return fetched.withColumn(
        "fetch_id", F.xxhash64("url", "attempt", "fetched_at").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    )


# Executors may not have this package installed; ship the fetch code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
