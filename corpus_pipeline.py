"""The corpus pipeline: documents in, clean, distinct, uncontaminated and tokenised documents out.

Each stage works on all documents that the stage before kept; run() writes its result as
Parquet in the session's shared folder and reads it back for the next. All stages but the
last return the columns they were given.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pagetables.llm import stages
from pagetables.sources.storage import checkpoint_dir

STAGES = [
    ("quality", stages.keep_good_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("benchmarks", stages.drop_contaminated),
    ("tokens", stages.encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-pipeline-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
