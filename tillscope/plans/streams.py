"""Streaming jobs over a folder of landed tables.

The stream source is the folder's ``scan_lines*.parquet`` (or
``workbook_rows*.parquet``) files, so newly landed files are picked up as new
micro-batches; the other tables are read as lookups.  Each job runs the stream
until all available files are processed (``availableNow``) and returns the
table it keeps.  Progress and outputs live in the shared folder, so running a
job again resumes from its checkpoint and changes nothing when no new files
arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope import storage, streaming
from tillscope.plans import facts as facts_sql
from tillscope.plans import wide_sheets as wide_sql
from tillscope.sources.tables import read_table


# Waiting files up to this many bytes together are processed as one micro-batch.
BATCH_BYTES = 8 << 30


def stream_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` in ``root`` as a stream of its files: those named
    ``<name>*.parquet``, and the part files where such a name is a folder.

    A micro-batch takes all files that wait, up to ``BATCH_BYTES``: its fixed cost
    (verdicts, months and tables brought up to date) then doesn't grow with their number.
    """
    schema = read_table(spark, root, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{root}/{name}*.parquet")
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _dirs(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    base = f"{storage.stream_root(spark, root)}/{job}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_land_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Land sales facts from the stream of first-sheet rows."""
    out, checkpoint = _dirs(spark, root, "fact_landing")
    _run(streaming.fact_landing_stream(
        stream_source(spark, root, "scan_lines"),
        read_table(spark, root, "workbook_files"),
        read_table(spark, root, "workbook_rows"),
        out, checkpoint,
    ))
    return streaming.streamed_facts(spark, out)


def _monthly(spark: SparkSession, root: str) -> str:
    out, checkpoint = _dirs(spark, root, "monthly_cube")
    _run(streaming.monthly_cube_stream(
        stream_source(spark, root, "scan_lines"),
        read_table(spark, root, "workbook_files"),
        read_table(spark, root, "workbook_rows"),
        out, checkpoint,
    ))
    return out


def stream_monthly_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per category kept current as rows stream in."""
    return streaming.streamed_monthly_by_category(spark, _monthly(spark, root))


def stream_latest_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The four headline KPIs refreshed as rows stream in."""
    return streaming.streamed_kpis(spark, _monthly(spark, root))


def stream_compare_indices(spark: SparkSession, root: str) -> DataFrame:
    """Each upload's index comparison built as its sheet rows stream in."""
    out, checkpoint = _dirs(spark, root, "index_comparison")
    _run(streaming.index_comparison_stream(
        stream_source(spark, root, "workbook_rows"),
        read_table(spark, root, "workbook_files"),
        out, checkpoint,
    ))
    return streaming.streamed_comparison(spark, out)


# Reference SQL: a drained stream must equal the batch result.
STREAM_LAND_SALES_FACTS_SQL = facts_sql.LAND_SALES_FACTS_SQL
STREAM_MONTHLY_BY_CATEGORY_SQL = facts_sql.MONTHLY_BY_CATEGORY_SQL
STREAM_LATEST_KPI_SQL = facts_sql.LATEST_KPIS_SQL
STREAM_COMPARE_INDICES_SQL = wide_sql.COMPARE_INDICES_SQL
