"""Keeping the monthly cube, monthly turnover per category and the headline
KPIs up to date from a stream of first-sheet rows.

Per micro-batch:

1. the batch's rows are summed once per upload, row class and cube key; the
   landed sums are written under ``(period, batch_id)`` and the row statistics
   under ``batch_id``;
2. the current uploads (latest accepted upload of each file name) are derived
   from the registry and the statistics of all batches;
3. only the months the batch can change are rebuilt: its own months and every
   month of any upload sharing a file name with an upload in the batch (a
   rejection found now can hand a file name back to an older upload);
4. those month partitions of the cube and of the category table are
   overwritten in place; a month left without rows keeps a marker row with
   ``n_rows = 0`` so its old content is replaced too;
5. the four KPIs are recomputed from the cube, which is small.

Late rows update their own month however old; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope import storage
from tillscope.operators import facts, kpi, landing, trends, uploads
from tillscope.streaming.facts import STATS_SCHEMA
from tillscope.streaming.sinks import overwrite_partitions, read_or_empty, with_batch

UPLOAD_CUBE_SCHEMA = (
    "upload_id bigint, period date, category string, subcategory string, "
    "classification string, amount decimal(28,2), quantity decimal(28,2), n_rows bigint, "
    "null_amounts bigint, batch_id bigint"
)
CUBE_SCHEMA = (
    "period date, category string, subcategory string, classification string, "
    "amount decimal(28,2), quantity decimal(28,2), n_rows bigint, null_amounts bigint"
)
MONTHLY_SCHEMA = "period date, category string, amount decimal(28,2), n_rows bigint"


def _paths(out_dir: str) -> dict[str, str]:
    names = ("upload_cube", "stats", "cube", "monthly_by_category", "kpis")
    return {name: f"{out_dir}/{name}" for name in names}


def _markers(months: DataFrame, schema: str) -> DataFrame:
    """One ``n_rows = 0`` row per month, so rewriting a month that lost all its
    rows still replaces its partition."""
    spark = months.sparkSession
    template = spark.createDataFrame([], schema)
    cols = []
    for field in template.schema.fields:
        if field.name == "period":
            cols.append(F.col("period"))
        elif field.name == "n_rows":
            cols.append(F.lit(0).cast("long").alias("n_rows"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return months.select(*cols)


def monthly_cube_stream(
    rows: DataFrame,
    files: DataFrame,
    workbook_rows: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the monthly cube, monthly category totals and KPIs."""
    paths = _paths(out_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One pass over the batch's rows; both tables below come from it.
        summary = storage.materialize(landing.upload_summary(batch))
        per_upload = landing.summary_cube(summary).select(
            "upload_id", *facts.CUBE_KEYS,
            F.col("amount").cast("decimal(28,2)").alias("amount"),
            F.col("quantity").cast("decimal(28,2)").alias("quantity"),
            "n_rows", "null_amounts",
        )
        overwrite_partitions(
            with_batch(per_upload, batch_id), paths["upload_cube"], ["period", "batch_id"]
        )
        overwrite_partitions(
            with_batch(landing.summary_stats(summary), batch_id), paths["stats"], ["batch_id"]
        )
        batch_uploads = summary.select("upload_id").distinct()

        stats = landing.merge_row_stats(read_or_empty(spark, paths["stats"], STATS_SCHEMA))
        verdicts = landing.verdicts_from_stats(files, workbook_rows, stats)
        current = storage.materialize(uploads.current_uploads(verdicts))
        names = files.join(batch_uploads, "upload_id", "left_semi").select("file_name")
        related = files.join(names, "file_name", "left_semi").select("upload_id")
        all_cubes = read_or_empty(spark, paths["upload_cube"], UPLOAD_CUBE_SCHEMA)
        months = storage.materialize(
            all_cubes.join(related, "upload_id", "left_semi").select("period").distinct()
        )
        touched = all_cubes.join(months, "period", "left_semi")
        cube = storage.materialize(facts.monthly_fact_cube(touched, current))
        overwrite_partitions(
            cube.unionByName(_markers(months, CUBE_SCHEMA)), paths["cube"], ["period"]
        )
        monthly = trends.monthly_by(cube, "category").withColumn("n_rows", F.lit(1).cast("long"))
        overwrite_partitions(
            monthly.unionByName(_markers(months, MONTHLY_SCHEMA)),
            paths["monthly_by_category"], ["period"],
        )
        kpi.latest_kpis(streamed_cube(spark, out_dir)).write.mode("overwrite").parquet(
            paths["kpis"]
        )

    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_cube(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monthly cube kept by :func:`monthly_cube_stream`."""
    cube = read_or_empty(spark, _paths(out_dir)["cube"], CUBE_SCHEMA)
    return cube.filter(F.col("n_rows") > 0)


def streamed_monthly_by_category(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly turnover per category kept by :func:`monthly_cube_stream`."""
    table = read_or_empty(spark, _paths(out_dir)["monthly_by_category"], MONTHLY_SCHEMA)
    return table.filter(F.col("n_rows") > 0).select("period", "category", "amount")


def streamed_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The four headline KPIs as of the last processed batch."""
    return read_or_empty(
        spark, _paths(out_dir)["kpis"],
        "kpi string, period date, total decimal(28,2), prev_year_total decimal(28,2), "
        "prev_month_total decimal(28,2), yoy_pct double, mom_pct double, is_negative boolean",
    )
