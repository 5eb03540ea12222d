"""Landing of the first-sheet rows as typed monthly sales facts.

Rules, applied per upload:

* the header row (sheet 0, row 0 of the raw rows) must name all seven
  required columns, compared after stripping white space and lower-casing;
* a row is kept when category and subcategory are present and the
  subcategory is not out of scope;
* a kept row with a null year or month rejects the whole upload;
* year and month truncate toward zero; a row outside month 1-12 or year
  1000-9999 is dropped.

The per-upload verdict is an aggregate with map-side partial aggregation, so
an upload holding a large share of all rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope import labels, storage
from tillscope.functions.text import normalized_name

FACT_SCHEMA = (
    "upload_id bigint, row_num int, year int, month int, period date, year_month string, "
    "category string, subcategory string, classification string, amount decimal(18,2), "
    "quantity decimal(18,2), outlet_code string, product_name string"
)

FACT_COLUMNS = (
    "upload_id", "row_num", "year", "month", "period", "year_month", "category",
    "subcategory", "classification", "amount", "quantity", "outlet_code", "product_name",
)


def header_names(workbook_rows: DataFrame) -> DataFrame:
    """``upload_id, names``: the normalised names of each upload's header row."""
    return (
        workbook_rows.filter((F.col("sheet_pos") == 0) & (F.col("row_pos") == 0))
        .select("upload_id", F.explode("cells").alias("c"))
        .groupBy("upload_id")
        .agg(F.collect_set(normalized_name(F.col("c.value"))).alias("names"))
    )


def check_required_columns(
    files: DataFrame,
    workbook_rows: DataFrame,
    required: Sequence[str] = labels.REQUIRED_COLUMNS,
) -> DataFrame:
    """One row per upload and required name: is it in the header row?"""
    grid = files.select(
        "upload_id", F.explode(F.array(*[F.lit(c) for c in required])).alias("column_name")
    )
    return grid.join(header_names(workbook_rows), "upload_id", "left").select(
        "upload_id",
        "column_name",
        F.coalesce(F.array_contains("names", F.col("column_name")), F.lit(False)).alias("present"),
    )


def _row_rules(excluded: Sequence[str]) -> dict[str, Column]:
    null_key = F.col("kategori").isNull() | F.col("subkategori").isNull()
    out_of_scope = ~null_key & F.col("subkategori").isin(list(excluded))
    kept = ~null_key & ~out_of_scope
    null_year_month = F.col("tahun").isNull() | F.col("bulan").isNull()
    # Truncation toward zero keeps t in [1000, 10000) and b in [1, 13) valid.
    in_range = (
        (F.col("tahun") >= 1000) & (F.col("tahun") < 10000)
        & (F.col("bulan") >= 1) & (F.col("bulan") < 13)
    )
    valid_date = ~null_year_month & F.coalesce(in_range, F.lit(False))
    return {
        "null_key": null_key,
        "excluded": out_of_scope,
        "kept": kept,
        "null_year_month": null_year_month,
        "bad_date": kept & ~valid_date,
        "lands": kept & valid_date,
    }


def _count_true(c: Column) -> Column:
    return F.sum(c.cast("long"))


def upload_row_stats(
    scan_lines: DataFrame, excluded: Sequence[str] = labels.EXCLUDED_SUBCATEGORIES
) -> DataFrame:
    """Per upload: rows in, rows dropped by each rule, and whether a kept row
    lacks its year or month."""
    r = _row_rules(excluded)
    return scan_lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        _count_true(r["null_key"]).alias("null_key"),
        _count_true(r["excluded"]).alias("excluded"),
        _count_true(r["bad_date"]).alias("bad_date"),
        F.max(r["kept"] & r["null_year_month"]).alias("null_year_month"),
    )


def upload_verdicts(
    files: DataFrame,
    scan_lines: DataFrame,
    workbook_rows: DataFrame,
    required: Sequence[str] = labels.REQUIRED_COLUMNS,
    excluded: Sequence[str] = labels.EXCLUDED_SUBCATEGORIES,
) -> DataFrame:
    """One row per upload: verdict, reason, missing columns and row counts.

    Columns: ``upload_id, file_name, uploaded_at, accepted, reason,
    missing_columns, rows_in, null_key, excluded, bad_date, rows_kept``.
    """
    stats = upload_row_stats(scan_lines, excluded)
    return verdicts_from_stats(files, workbook_rows, stats, required)


# Row classes of the per-upload summary: landed, or the first rule that drops it.
LANDS, NULL_KEY, EXCLUDED, BAD_DATE, NULL_YEAR_MONTH = 0, 1, 2, 3, 4


def upload_summary(
    scan_lines: DataFrame, excluded: Sequence[str] = labels.EXCLUDED_SUBCATEGORIES
) -> DataFrame:
    """One pass over the first-sheet rows serving both the verdicts and the cube.

    Rows are summed per upload, row class and - for landed rows only - month,
    category, subcategory and classification: ``upload_id, row_class, period,
    category, subcategory, classification, amount, quantity, n_rows,
    null_amounts``.  Dropped rows collapse into one group per upload and class,
    so the summary is far smaller than the rows while every count survives.
    """
    r = _row_rules(excluded)
    row_class = (
        F.when(r["null_key"], F.lit(NULL_KEY))
        .when(r["excluded"], F.lit(EXCLUDED))
        .when(r["kept"] & r["null_year_month"], F.lit(NULL_YEAR_MONTH))
        .when(r["bad_date"], F.lit(BAD_DATE))
        .otherwise(F.lit(LANDS))
    )
    lands = F.col("row_class") == LANDS

    def landed(c: str) -> Column:
        return F.when(lands, F.col(c))

    year = landed("tahun").cast("int")
    month = landed("bulan").cast("int")
    return (
        scan_lines.withColumn("row_class", row_class)
        .groupBy(
            "upload_id",
            "row_class",
            F.make_date(year, month, F.lit(1)).alias("period"),
            landed("kategori").alias("category"),
            landed("subkategori").alias("subcategory"),
            landed("klasifikasi").alias("classification"),
        )
        .agg(
            F.sum("total_expenditure").alias("amount"),
            F.sum("total_quantity").alias("quantity"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("total_expenditure").isNull()).alias("null_amounts"),
        )
    )


def upload_digests(scan_lines: DataFrame) -> DataFrame:
    """``(upload_id, digest)``: a sum of row hashes, so digests of parts of an upload
    add up to that of the whole.  When a row was landed doesn't count."""
    row = F.xxhash64(*[c for c in scan_lines.columns if c != "loaded_at"])
    return scan_lines.groupBy("upload_id").agg(F.sum(row.cast("decimal(38,0)")).alias("digest"))


def held_uploads(uploads: DataFrame, digests: DataFrame, summary: DataFrame) -> DataFrame:
    """``(upload_id, digest, periods)`` of the listed ``uploads``: what their rows add up
    to and the months these lie in.  Uploads without rows are left out."""
    whole = digests.groupBy("upload_id").agg(F.sum("digest").cast("string").alias("digest"))
    months = summary_cube(summary).groupBy("upload_id").agg(F.collect_set("period").alias("periods"))
    return uploads.select("upload_id").join(whole, "upload_id").join(months, "upload_id").select("upload_id", "digest", "periods")


def summary_stats(summary: DataFrame) -> DataFrame:
    """Per-upload row statistics (as :func:`upload_row_stats`) from the summary."""
    cls = F.col("row_class")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n_rows")).otherwise(F.lit(0))).cast("long")

    return summary.groupBy("upload_id").agg(
        F.sum("n_rows").cast("long").alias("rows_in"),
        rows_where(cls == NULL_KEY).alias("null_key"),
        rows_where(cls == EXCLUDED).alias("excluded"),
        rows_where(cls.isin(BAD_DATE, NULL_YEAR_MONTH)).alias("bad_date"),
        F.max(cls == NULL_YEAR_MONTH).alias("null_year_month"),
    )


def summary_cube(summary: DataFrame) -> DataFrame:
    """The landed part of the summary, per upload and cube key."""
    return summary.filter(F.col("row_class") == LANDS).drop("row_class")


def merge_row_stats(stats: DataFrame) -> DataFrame:
    """Combine partial row statistics of the same upload (e.g. from several
    stream batches) into one row per upload."""
    return stats.groupBy("upload_id").agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum("null_key").alias("null_key"),
        F.sum("excluded").alias("excluded"),
        F.sum("bad_date").alias("bad_date"),
        F.max("null_year_month").alias("null_year_month"),
    )


def verdicts_from_stats(
    files: DataFrame,
    workbook_rows: DataFrame,
    stats: DataFrame,
    required: Sequence[str] = labels.REQUIRED_COLUMNS,
) -> DataFrame:
    """Upload verdicts from the header rows and per-upload row statistics
    (:func:`upload_row_stats`, one row per upload)."""
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.when(F.col("names").isNull(), wanted).otherwise(
        F.filter(wanted, lambda c: ~F.array_contains(F.col("names"), c))
    )
    reason = F.when(F.size("missing_columns") > 0, F.lit("missing_columns")).when(
        F.coalesce(F.col("null_year_month"), F.lit(False)), F.lit("null_year_or_month")
    )
    counts = ["rows_in", "null_key", "excluded", "bad_date"]
    return (
        files.select("upload_id", "file_name", "uploaded_at")
        .join(header_names(workbook_rows), "upload_id", "left")
        .join(stats, "upload_id", "left")
        .select(
            "upload_id", "file_name", "uploaded_at", "null_year_month",
            missing.alias("missing_columns"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        )
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn(
            "rows_kept",
            F.when(
                F.col("accepted"),
                F.col("rows_in") - F.col("null_key") - F.col("excluded") - F.col("bad_date"),
            ).otherwise(F.lit(0)).cast("long"),
        )
        .select(
            "upload_id", "file_name", "uploaded_at", "accepted", "reason", "missing_columns",
            *counts, "rows_kept",
        )
    )


def reject_uploads(verdicts: DataFrame) -> DataFrame:
    """Rejected uploads with the reason and the missing required columns."""
    return verdicts.filter(~F.col("accepted")).select(
        "upload_id",
        "file_name",
        "reason",
        F.when(F.col("reason") == "missing_columns", F.col("missing_columns"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing_columns"),
    )


def load_quality_report(verdicts: DataFrame) -> DataFrame:
    """Rows in, rows dropped per rule and rows landed, per upload."""
    return verdicts.select(
        "upload_id", "rows_in", "null_key", "excluded", "bad_date", "accepted", "rows_kept"
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` are all non-null."""
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    return df.filter(cond)


def exclude_labels(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is not exactly one of ``values`` (nulls are kept)."""
    return df.filter(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def coerce_year_month(df: DataFrame, year: str = "tahun", month: str = "bulan") -> DataFrame:
    """Integer ``year`` and ``month`` columns, truncated toward zero.

    Rows outside month 1-12 or year 1000-9999 (or with either missing) are
    dropped; the range test runs on the raw value, which keeps the cast from
    ever overflowing.
    """
    y, m = F.col(year), F.col(month)
    valid = F.coalesce((y >= 1000) & (y < 10000) & (m >= 1) & (m < 13), F.lit(False))
    return df.filter(valid).withColumn("year", y.cast("int")).withColumn("month", m.cast("int"))


def derive_period(df: DataFrame) -> DataFrame:
    """Adds ``period`` (first day of the month) and ``year_month`` (``YYYY-MM``)."""
    period = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return df.withColumn("period", period).withColumn(
        "year_month", F.date_format(period, "yyyy-MM")
    )


def clean_rows(
    scan_lines: DataFrame, excluded: Sequence[str] = labels.EXCLUDED_SUBCATEGORIES, carry: Sequence[str] = ()
) -> DataFrame:
    """First-sheet rows passing the row rules, typed and renamed (no verdict):
    null keys dropped, out-of-scope subcategories removed, year and month
    coerced, month derived.  Columns in ``carry`` stay as they are."""
    return (
        scan_lines.transform(drop_null_keys, ["kategori", "subkategori"])
        .transform(exclude_labels, "subkategori", excluded)
        .transform(coerce_year_month)
        .transform(derive_period)
        .select(
            "upload_id",
            "row_num",
            "year",
            "month",
            "period",
            "year_month",
            F.col("kategori").alias("category"),
            F.col("subkategori").alias("subcategory"),
            F.col("klasifikasi").alias("classification"),
            F.col("total_expenditure").alias("amount"),
            F.col("total_quantity").alias("quantity"),
            F.col("kode_outlet").alias("outlet_code"),
            F.col("nama_barang").alias("product_name"),
            *carry,
        )
    )


def land_sales_facts(rows: DataFrame, uploads: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean rows of the uploads listed in ``uploads`` (a one-column
    ``upload_id`` table, typically the accepted ones)."""
    return rows.join(uploads.select("upload_id"), "upload_id", "left_semi").select(*FACT_COLUMNS, *carry)


# A preview first counts rows by blocks of this many row numbers.
PREVIEW_BLOCK = 64
# Blocks that previews start in (a few for each upload) are broadcast up to this many.
MAX_BROADCAST_BLOCKS = 2_000_000


def first_blocks(kept: DataFrame, n: int) -> DataFrame:
    """``(upload_id, block)``: the blocks that hold each upload's first ``n`` rows, from
    rows that name their ``block``.  A null block comes first, as null row numbers do."""
    before = Window.partitionBy("upload_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = kept.groupBy("upload_id", "block").count()
    return counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).filter(F.col("before") < n).select("upload_id", "block")


def preview(
    scan_lines: DataFrame,
    n: int = 10,
    excluded: Sequence[str] = labels.EXCLUDED_SUBCATEGORIES,
) -> DataFrame:
    """First ``n`` rows of each upload that pass the key and scope rules, by row number.

    Counts per block of row numbers tell which blocks hold an upload's first ``n``
    rows.  Only the rows of those blocks are sorted and ranked, so the memory of a task
    depends on its number of uploads and not on their length.
    """
    kept = scan_lines.filter(_row_rules(excluded)["kept"]).withColumn("block", F.floor(F.col("row_num") / PREVIEW_BLOCK))
    first = first_blocks(kept, n).toDF("first_upload", "first_block")
    in_first = F.col("upload_id").eqNullSafe(F.col("first_upload")) & F.col("block").eqNullSafe(F.col("first_block"))
    w = Window.partitionBy("upload_id").orderBy("row_num")
    return (
        kept.join(storage.bounded_broadcast(first, MAX_BROADCAST_BLOCKS), in_first, "left_semi")
        .withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= n)
        .select(
            "upload_id", "pos", "row_num", "tahun", "bulan", "kategori", "subkategori",
            "klasifikasi", "total_expenditure", "total_quantity", "kode_outlet", "nama_barang",
        )
    )
