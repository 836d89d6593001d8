"""Corpus queries: each applies one operator to its whole table and returns ids, digests and decisions."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm import bpe, decontaminate, imatch, lexical_search, license_scan, line_quality, packing, sharding, simhash, toxicity, url_filter, warc
from pagetables.sources.storage import checkpoint_dir, checkpointed

#: Scores from here on count as 1.
DECISION = 0.3


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _scores(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= DECISION).cast("int").alias("predicted"))


def contaminated(found: Column) -> Column:
    """At least a twentieth of the words stand in benchmark passages."""
    n_hit = decontaminate.n_removed(found.removal_spans)
    return (n_hit > 0) & (20 * n_hit >= found.n_words)


def tokenizer_rules(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file, from the folder given or that in TOKENIZER_DIR."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), _fold(4) == 2
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return _scores(toxicity.with_toxicity(docs, model, "score"), "score", held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), _fold(5) == 0
    model = line_quality.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return _scores(line_quality.with_quality(docs, model, "score"), "score", held_out)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id that links of 4 or fewer bits reach from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle_words=4, most_bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages of 13 words or more, and how much of each document does."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("benchmark_hits")
    return decontaminate.with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        found.n_words.alias("n_words"),
        decontaminate.n_removed(found.removal_spans).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from them."""
    rules = tokenizer_rules()
    encoded = bpe.with_token_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"), rules)
    return bpe.with_decoded_text(encoded.drop("text"), rules).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it holds against an edited text and the next document's."""
    return imatch.neighbour_fingerprints(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard (of 16) and place of every document, and where it would go with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.with_slots(sharding.with_shard(docs, "doc_id", [1.0] * 16), "shard", "doc_id")
    return sharding.with_shard(placed, "doc_id", [1.0] * 17, "grown_shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


#: Host and path of pages to leave out, and of exceptions. The longest that fits a page decides.
BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's address, and the rule behind it; pages that no rule fits are allowed."""
    return url_filter.with_verdicts(read_table(spark, tables_dir, "pages").select("page_id", "url"), BLOCKED, ALLOWED).drop("url")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, and list the records as read back from them."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), checkpoint_dir(spark), date)
    return warc.read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return license_scan.with_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.search(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, and their places in training sequences of that length."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer_rules(name="byte_bpe_50k.json"))
    kept = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.with_places(checkpointed(kept))
