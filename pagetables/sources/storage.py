"""Where outputs live, and the Parquet/CSV sources and sinks.

Outputs are directories of part files under a shared root.  The root comes
from the session: ``spark.pagetables.store`` when set, otherwise a folder in
the cluster's checkpoint directory (``spark.checkpoint.dir``), so that every
executor sees the same files and a lost executor loses nothing.  Only a
local-mode session without any checkpoint directory gets a fresh temporary
folder, which is how tests run.
"""

from __future__ import annotations

import hashlib
import tempfile
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "spark.pagetables.store"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set up in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    folder = tempfile.mkdtemp(prefix="pagetables-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder of stored outputs (roster, attributes, curated, side tables)."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/pagetables-store"
        spark.conf.set(STORE_CONF, root)
    return root.rstrip("/")


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of stored output ``name`` built from the crawl at ``tables_dir``.

    Outputs of different crawls live apart, so rebuilding one never mixes
    in runs of another that happen to share run ids.
    """
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/crawl-{key}/{name}"


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Load a stored Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet into a new folder; an existing folder is an error.

    Stored tables are never overwritten in place: a rebuild goes into a new
    version folder (see ``VersionedTable``), so nothing is ever deleted.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header into a new folder, quoting like common CSV readers."""
    writer = (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly in the session's shared checkpoint folder.

    Used where a job needs the same intermediate more than once (parsed pages,
    a label list and the rows it describes), so the work is done once and a
    lost executor does not force it again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` into a new folder of the checkpoint directory and read it back.

    Cuts lineage like a checkpoint, but Spark then knows the table's size: it
    broadcasts it in a join only if it is small, and can split skewed keys.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid4().hex}"
    sink_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*(F.col(f"`{name}`") for name in df.columns))


class _StoredTable:
    """A folder whose subfolders count once a marker in them says that all their files are written."""

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root, root.getFileSystem(conf), jvm

    def complete(self, folder: str) -> None:
        _, fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, self.MARKER), False).close()


class GrowingTable(_StoredTable):
    """A stored table that only grows, by parts that are each committed once all their files are written.

    A stopped job keeps the parts it has committed, and jobs that add at the same time don't meet.
    """

    def parts(self, name: str = "") -> list[str]:
        """Folders of the committed parts, or of the one with this name."""
        root, fs, jvm = self._fs()
        if not fs.exists(root):
            return []
        folders = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith(f"part={name}")]
        return sorted(path.toString() for path in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(path, self.MARKER)))

    def add(self, df: DataFrame, name: str = "") -> None:
        """Add a part. One with a ``name`` is added once: a repeated job finds it there and leaves it."""
        if not name or not self.parts(f"{name}."):
            folder = f"{self.path}/part={name}.{uuid4().hex}"
            sink_parquet(df, folder)
            self.complete(folder)

    def read(self, schema) -> DataFrame:
        """All committed parts; an empty table if there are none."""
        parts = self.parts()
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)


class VersionedTable(_StoredTable):
    """A stored table that is replaced by writing a new version beside the old.

    Each rebuild or merge claims a number, writes ``version=N`` and commits it
    with a ``_COMMITTED`` marker once every file is written; readers take the
    newest committed version.  So no plan overwrites the files it reads, builds
    at the same time never share a folder, a stopped write leaves the current
    version intact, and nothing is ever deleted.  Old versions are kept; a
    retention job may remove them.
    """

    def current_version(self, complete_only: bool = True) -> int | None:
        root, fs, jvm = self._fs()
        if not fs.exists(root):
            return None
        best = None
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("version="):
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), self.MARKER)
            if complete_only and not fs.exists(marker):
                continue
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            best = n if best is None or n > best else best
        return best

    def current_path(self) -> str | None:
        version = self.current_version()
        return None if version is None else f"{self.path}/version={version}"

    def begin(self) -> str:
        """The folder of a new version, claimed for this build alone; write into it, then ``complete`` it."""
        root, fs, jvm = self._fs()
        version = self.current_version(complete_only=False)
        version = 0 if version is None else version + 1
        while True:
            try:  # fails if the file is there, so only one build gets the number
                fs.create(jvm.org.apache.hadoop.fs.Path(root, f"_CLAIMED-{version}"), False).close()
                return f"{self.path}/version={version}"
            except Py4JJavaError as taken:
                if "AlreadyExists" not in taken.java_exception.getClass().getName() and "already exists" not in str(taken.java_exception):
                    raise
                version += 1

    def read(self, schema=None) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else scan_parquet(self.spark, path, schema)

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return the stored rows."""
        target = self.begin()
        sink_parquet(df, target, partition_by)
        self.complete(target)
        # Read back with the written schema: partition values would otherwise
        # be typed from folder names (a run id would come back as int).
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)


class BucketedTable(VersionedTable):
    """A stored table of rows by key, in buckets of keys, of which a merge rewrites only those it touches.

    A version holds the buckets that it changed; a bucket's current rows are those of the newest
    committed version that has it. A table keeps the number of buckets that it starts with.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None):
        super().__init__(spark, path)
        root, fs, _ = self._fs()
        found = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        kept = [int(name.split("-")[1]) for name in found if name.startswith("buckets-")]
        self.buckets = kept[0] if kept else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path, self.key = f"{self.path}/buckets-{self.buckets}", key

    def current_buckets(self) -> dict[int, str]:
        """Folder of each bucket's current rows."""
        _, fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path
        versions = [status.getPath().getParent() for status in fs.globStatus(path(f"{self.path}/version=*/{self.MARKER}")) or []]
        found = {}
        for version in sorted(versions, key=lambda p: int(p.getName().split("=")[1])):
            for status in fs.listStatus(version):
                if status.getPath().getName().startswith("bucket="):
                    found[int(status.getPath().getName().split("=")[1])] = status.getPath().toString()
        return found

    def read_buckets(self, schema, buckets: set[int] | None = None) -> DataFrame:
        """Current rows of some or all buckets."""
        paths = [folder for bucket, folder in self.current_buckets().items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, rows: DataFrame, combine) -> DataFrame:
        """Merge ``rows`` in: ``combine(both)`` gives the rows to keep of stored and new ones of the same buckets."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = written(rows)
        touched = {row[0] for row in rows.select(bucket).distinct().collect()}
        if touched:
            version = self.begin()
            both = self.read_buckets(rows.schema, touched).unionByName(rows)
            kept = combine(both).select(*rows.columns, bucket.alias("bucket"))
            sink_parquet(kept.repartition(len(touched), "bucket"), version, partition_by=["bucket"])
            self.complete(version)
        return self.read_buckets(rows.schema)
