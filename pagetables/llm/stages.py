"""Pipeline stages of the form (spark, docs, tables_dir) -> DataFrame, each built on one operator.

docs has the columns of the documents table, and may have more. Rows with nulls are judged
like empty texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm import bpe, decontaminate, line_quality, simhash, toxicity
from pagetables.llm.queries import DECISION, contaminated, read_table, tokenizer_rules


def _free_name(docs: DataFrame) -> str:
    """A column name that docs doesn't have."""
    return "_" * (1 + max(map(len, docs.columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line model accepts; it learns from the judged documents of the table."""
    model, score = line_quality.fit(docs, read_table(spark, tables_dir, "labels")), _free_name(docs)
    return line_quality.with_quality(docs, model, score).filter(F.col(score) >= DECISION).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't called toxic; the model learns from judged documents that are still there."""
    model, score = toxicity.fit(docs, read_table(spark, tables_dir, "labels")), _free_name(docs)
    return toxicity.with_toxicity(docs, model, score).filter(F.col(score) < DECISION).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once. Documents without an id stay.

    Rows are told apart by id and text, so one id may stand on several texts.
    """
    key, kept = _free_name(docs), _free_name(docs) + "_"
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words=4, most_bits=4).filter("not doc_id.no_id")
    own = F.col("doc_id") == F.col("component_id")
    marks = groups.groupBy(F.col("doc_id").alias(key), own.alias(kept)).count().filter(~F.col(kept) | (F.col("count") > 1)).select(key, kept)
    marked = docs.withColumn(key, row).join(marks, key, "left")
    once = marked.filter(kept).dropDuplicates([key])
    return marked.filter(F.col(kept).isNull()).unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages, unchanged."""
    hits = _free_name(docs)
    found = decontaminate.with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), column=hits)
    return found.filter(~contaminated(F.col(hits))).drop(hits)


def encode_and_decode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with token_ids and the text decoded from them; columns of these names are replaced."""
    rules = tokenizer_rules()
    return bpe.with_decoded_text(bpe.with_token_ids(docs, rules), rules)
