"""Landing sales facts from a stream of first-sheet rows.

Per micro-batch the cleaned rows and the per-upload row statistics are written
under the batch id.  The verdicts are then recomputed from the statistics of
all batches, so a null year arriving late still rejects the whole upload; the
quarantine table is rewritten from them.  The facts table is the staged rows
of every upload not in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.operators import landing
from tillscope.streaming.sinks import overwrite_partitions, read_or_empty, with_batch

STATS_SCHEMA = (
    "upload_id bigint, rows_in bigint, null_key bigint, excluded bigint, bad_date bigint, "
    "null_year_month boolean, batch_id bigint"
)


def _paths(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/{name}" for name in ("staged", "stats", "rejected")}


def fact_landing_stream(
    rows: DataFrame,
    files: DataFrame,
    workbook_rows: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing the first-sheet rows of the streaming DataFrame ``rows``.

    ``files`` and ``workbook_rows`` are lookup tables, complete for every upload
    whose rows arrive.  Returns the running query.
    """
    paths = _paths(out_dir)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        overwrite_partitions(
            with_batch(landing.clean_rows(batch), batch_id), paths["staged"], ["batch_id"]
        )
        overwrite_partitions(
            with_batch(landing.upload_row_stats(batch), batch_id), paths["stats"], ["batch_id"]
        )
        stats = landing.merge_row_stats(read_or_empty(spark, paths["stats"], STATS_SCHEMA))
        verdicts = landing.verdicts_from_stats(files, workbook_rows, stats)
        landing.reject_uploads(verdicts).write.mode("overwrite").parquet(paths["rejected"])

    writer = rows.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table kept by :func:`fact_landing_stream`."""
    return read_or_empty(
        spark, _paths(out_dir)["rejected"],
        "upload_id bigint, file_name string, reason string, missing_columns array<string>",
    )


def streamed_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed facts: staged rows of every upload that is not rejected."""
    schema = landing.FACT_SCHEMA + ", batch_id bigint"
    staged = read_or_empty(spark, _paths(out_dir)["staged"], schema)
    rejected = streamed_rejects(spark, out_dir).select("upload_id")
    return staged.join(rejected, "upload_id", "left_anti").select(*landing.FACT_COLUMNS)
