"""Shared storage: where jobs checkpoint and write their tables.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs cut lineage
there and write their output tables below it, so a lost executor never takes
materialised data with it.  Only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import contextlib
import functools
import hashlib
import json
import os
import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Temporary roots handed out to local sessions that name no shared folder.
_local_roots: dict[int, str] = {}


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect client."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no local SparkContext
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder; any other
    master must name one, because a machine-local folder is not shared.
    """
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and sc is not None:
        root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors"
            )
        key = id(sc)
        if key not in _local_roots:
            _local_roots[key] = tempfile.mkdtemp(prefix="tillscope-")
        root = _local_roots[key]
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


@functools.cache
def code_digest() -> str:
    """Digest of this package's source, so tables derived by one version of the
    code are never served to another."""
    package = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, _, names in sorted(os.walk(package)):
        for name in sorted(names):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode("utf-8"))
                    h.update(fh.read())
    return h.hexdigest()


def table_root(spark: SparkSession, source_root: str) -> str:
    """Folder for the tables derived from one source folder by this code version."""
    digest = hashlib.sha1(source_root.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tables/{digest}-{code_digest()[:12]}"


def stream_root(spark: SparkSession, source_root: str) -> str:
    """Folder for the checkpoints and outputs of streams over one source folder.
    It stays the same when the code changes, so streams go on where they were."""
    digest = hashlib.sha1(source_root.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/streams/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and return a
    scan of it, cutting the lineage.

    Unlike an eager ``checkpoint()``, which runs the plan once to count and again
    to write, the plan runs once; the table survives lost executors.
    """
    return materialize_at(df, df.sparkSession)[0]


def materialize_at(df: DataFrame, spark: SparkSession) -> tuple[DataFrame, str]:
    """The same, with the folder of the table, for those who keep it."""
    path = f"{shared_root(spark)}/stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def bounded_broadcast(df: DataFrame, max_rows: int, staged: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows; a
    larger side is left to a shuffle join, where adaptive execution splits
    skewed partitions.  ``df`` is first materialised unless it is ``staged``
    already (a scan of a written table, cheap to count)."""
    done = df if staged else materialize(df)
    if done.count() <= max_rows:
        return F.broadcast(done)
    return done


# Partitions of a table that a task writes side by side, each to an open file.
MAX_OPEN_FILES = 400
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextlib.contextmanager
def side_by_side(spark: SparkSession):
    """Within this block tasks write a partitioned table as their rows come, with one
    open file for each partition, instead of sorting (and spilling) all rows first.
    Only tasks that meet more than ``MAX_OPEN_FILES`` partitions sort the rest."""
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, str(MAX_OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        else:
            spark.conf.set(OPEN_FILES_CONF, before)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: tuple[str, ...] = (),
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a scan of it.

    ``partition_by`` names a low-cardinality column for directory partitions;
    rows are rebalanced on it first so adaptive execution splits a hot
    partition instead of writing it from one task.  ``cluster_by`` range-
    partitions and sorts the rows so each file covers a narrow key range.
    Rerunning on the same input gives the same table.
    """
    out = df
    if partition_by is not None:
        out = out.hint("rebalance", partition_by)
        writer = out.sortWithinPartitions(partition_by, *cluster_by).write.partitionBy(partition_by)
    elif cluster_by:
        writer = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by).write
    else:
        writer = out.write
    writer.mode("overwrite").parquet(path)
    # The known schema lets an empty table (no data files) read back too.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Fingerprints taken within a ``one_look`` block.
_looked: ContextVar[dict | None] = ContextVar("looked", default=None)


@contextlib.contextmanager
def one_look():
    """Within this block (or a function with this decorator) the files of an input are
    listed once, so all tables brought up to date in it follow the same listing."""
    if _looked.get() is not None:
        yield
        return
    token = _looked.set({})
    try:
        yield
    finally:
        _looked.reset(token)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(path, length, modificationTime)`` of the files under ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths``: names, sizes and modification times.

    Listed with the ``binaryFile`` source without reading file contents, and
    reduced to one row in Spark (count and sum of per-file hashes), so a table
    of millions of files never reaches the driver as a listing.
    """
    looked = _looked.get()
    if looked and tuple(paths) in looked:
        return looked[tuple(paths)]
    row = list_files(spark, paths).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
        F.max("modificationTime").alias("latest"),
    ).first()
    found = f"{row['n']}-{row['h']}-{row['latest']}"
    if looked is not None:
        looked[tuple(paths)] = found
    return found


MARKER_SCHEMA = "fingerprint string, schema string, columns string"


def derived_table(
    spark: SparkSession,
    path: str,
    inputs: list[str],
    build,
    partition_by: str | None = None,
    cluster_by: tuple[str, ...] = (),
) -> DataFrame:
    """A table derived from the files under ``inputs``, rebuilt only when they change.

    ``build()`` returns the DataFrame to write at ``path``.  A marker written
    after the table records the fingerprint of the inputs it was built from;
    a missing or different marker (new files, or a crash between table and
    marker) triggers a rebuild.  Jobs that share an intermediate, such as the
    monthly cube behind every KPI, thereby compute it once per data change.
    """
    marker = f"{path}_source"
    current = input_fingerprint(spark, inputs)
    try:
        stored = spark.read.schema(MARKER_SCHEMA).json(marker).first()
    except Exception as err:  # no marker yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        stored = None
    if stored is not None and stored["fingerprint"] == current:
        schema = StructType.fromJson(json.loads(stored["schema"]))
        columns = json.loads(stored["columns"])
        return spark.read.schema(schema).parquet(path).select(*columns)
    df = build()
    table = write_table(df, path, partition_by=partition_by, cluster_by=cluster_by)
    spark.createDataFrame(
        [(current, df.schema.json(), json.dumps(df.columns))], MARKER_SCHEMA
    ).coalesce(1).write.mode("overwrite").json(marker)
    return table


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace exactly the partitions present in ``df``; others stay.

    Writing a unit of work (a stream batch, a merge batch) under its own key
    makes a retried unit replace its earlier attempt instead of adding to it.
    """
    with side_by_side(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` read with ``schema``; empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder does not exist before the first write
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
