"""Building each upload's index comparison from a stream of raw sheet rows.

Per micro-batch the raw rows are staged under the batch id.  Every upload the
batch touched is then recomputed from all of its staged rows, and the result
is written under the batch id together with a version row per touched upload.
Readers take, for each upload, only the rows of its latest version, so an
upload whose rows span several batches is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillscope import labels, storage
from tillscope.operators import index, sheets
from tillscope.streaming.sinks import overwrite_partitions, read_or_empty, with_batch

# Staged rows are spread over this many upload buckets, so recomputing the
# uploads of one batch reads only their buckets, not every staged row.
UPLOAD_BUCKETS = 256

# The list of latest versions, one row per upload, is broadcast up to this many rows.
MAX_BROADCAST_VERSIONS = 2_000_000

COMPARISON_SCHEMA = (
    "upload_id bigint, series string, period date, sales_index double, "
    "benchmark_index double, year int, month int, batch_id bigint"
)


def _bucket():
    return F.pmod(F.xxhash64("upload_id"), F.lit(UPLOAD_BUCKETS))


def _paths(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/{name}" for name in ("rows", "comparison", "versions")}


def index_comparison_stream(
    rows: DataFrame,
    files: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    base_year: int = labels.DEFAULT_BASE_YEAR,
    available_now: bool = True,
) -> StreamingQuery:
    """Start building the comparison from the streaming raw-row DataFrame ``rows``."""
    paths = _paths(out_dir)
    staged_schema = StructType(
        rows.schema.fields
        + [StructField("bucket", LongType()), StructField("batch_id", LongType())]
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("bucket", _bucket()).persist()
        # One task writes a bucket, so a batch adds a file to each and not one per task.
        by_bucket = with_batch(batch, batch_id).repartition("bucket")
        overwrite_partitions(by_bucket, paths["rows"], ["bucket", "batch_id"])
        touched = batch.select("upload_id", "bucket").distinct()
        overwrite_partitions(
            with_batch(touched.select("upload_id"), batch_id), paths["versions"], ["batch_id"]
        )
        staged = read_or_empty(spark, paths["rows"], staged_schema)
        mine = (
            staged.join(touched.select("bucket").distinct(), "bucket", "left_semi")
            .join(touched.select("upload_id"), "upload_id", "left_semi")
            .drop("bucket", "batch_id")
        )
        cells = storage.materialize(sheets.wide_sheet_cells(files, mine))
        cmp = index.compare_indices(cells, base_year)
        overwrite_partitions(with_batch(cmp, batch_id), paths["comparison"], ["batch_id"])
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_comparison(spark: SparkSession, out_dir: str) -> DataFrame:
    """Comparison rows of each upload's latest version."""
    paths = _paths(out_dir)
    versions = read_or_empty(spark, paths["versions"], "upload_id bigint, batch_id bigint")
    latest = versions.groupBy("upload_id").agg(F.max("batch_id").alias("batch_id"))
    cmp = read_or_empty(spark, paths["comparison"], COMPARISON_SCHEMA)
    # Without this the comparison itself may be broadcast, being small as files.
    latest = storage.bounded_broadcast(latest, MAX_BROADCAST_VERSIONS)
    return cmp.join(latest, ["upload_id", "batch_id"]).select(
        "upload_id", "series", "period", "sales_index", "benchmark_index", "year", "month"
    )
