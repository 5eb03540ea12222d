"""Upload registry logic: which uploads are current, which are byte copies.

Both are aggregates over the registry (one row per upload) with partial
aggregation, so a file name or content hash shared by many uploads never
collects its uploads into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_uploads(verdicts: DataFrame) -> DataFrame:
    """``upload_id`` of the latest accepted upload of every file name.

    Latest by ``uploaded_at``, ties to the larger ``upload_id``; file names
    compare exactly.  A rejected re-upload replaces nothing.
    """
    return (
        verdicts.filter(F.col("accepted"))
        .groupBy("file_name")
        .agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"))
        .select("upload_id")
    )


def dedupe_identical_uploads(files: DataFrame) -> DataFrame:
    """Uploads whose content hash equals that of an earlier upload.

    Uploads are ordered by ``uploaded_at``, ties by the smaller ``upload_id``;
    ``duplicate_of`` is the first upload with the hash.
    """
    first = files.groupBy("content_hash").agg(
        F.min(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("duplicate_of")
    )
    return (
        files.select("upload_id", "file_name", "content_hash")
        .join(first, "content_hash")
        .filter(F.col("upload_id") != F.col("duplicate_of"))
        .select("upload_id", "file_name", "duplicate_of")
    )


def panel_coverage(per_upload: DataFrame, uploads: DataFrame, files: DataFrame) -> DataFrame:
    """How well each panel's current uploads cover each month.

    ``per_upload`` holds monthly sums per upload (``upload_id, period, amount,
    n_rows``, such as the landed part of the upload summary); ``uploads`` lists
    the current upload ids.  Output: ``panel_code, period, n_uploads, n_rows,
    amount`` - a month fed by few uploads or rows is not complete yet.
    """
    return (
        per_upload.join(uploads.select("upload_id"), "upload_id", "left_semi")
        .groupBy("upload_id", "period")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("amount").alias("amount"))
        .join(files.select("upload_id", "panel_code"), "upload_id")
        .groupBy("panel_code", "period")
        .agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        )
    )


def upload_revisions(per_upload: DataFrame, uploads: DataFrame) -> DataFrame:
    """What each corrected re-upload changed, per month and category.

    ``per_upload`` holds monthly sums of the landed rows per upload (``upload_id,
    period, category, amount``), ``uploads`` the registry.  Uploads of one file name
    follow each other by ``uploaded_at``, ties by ``upload_id``; those without landed
    rows don't count.  Output: ``upload_id, replaced_id, period, category,
    old_amount, new_amount, change``.
    """
    sums = per_upload.groupBy("upload_id", "period", "category").agg(F.sum("amount").alias("amount"))
    versions = Window.partitionBy("file_name").orderBy("uploaded_at", "upload_id")
    links = (
        uploads.join(per_upload, "upload_id", "left_semi")
        .select("upload_id", F.lag("upload_id").over(versions).alias("replaced_id"))
        .where("replaced_id is not null")
    )
    nothing = F.lit(None).cast("decimal(28,2)")
    new = links.join(sums, "upload_id").withColumn("old", nothing).withColumnRenamed("amount", "new")
    old = (
        links.join(sums.withColumnRenamed("upload_id", "replaced_id"), "replaced_id")
        .withColumn("new", nothing).withColumnRenamed("amount", "old")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    return (
        new.unionByName(old)
        .groupBy("upload_id", "replaced_id", "period", "category")
        .agg(total("old").alias("old_amount"), total("new").alias("new_amount"))
        .withColumn("change", (F.col("new_amount") - F.col("old_amount")).cast("decimal(28,2)"))
    )


def turnover_vintages(per_upload: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``vintage, period, category, amount``: monthly turnover as it was known at the
    end of each month in which uploads may have come.

    ``per_upload`` holds monthly sums of the landed rows per upload (``upload_id,
    period, category, amount, n_rows``), ``verdicts`` every upload with ``file_name``,
    ``uploaded_at`` and ``accepted``.  An upload counts from the end of its month until
    that in which the next accepted version of its file came.  Each vintage is thus
    the one before plus what came minus what was replaced: a running sum over signed
    changes, without going through the uploads once per vintage.
    """
    end = verdicts.agg(F.last_day(F.max("uploaded_at").cast("date")).alias("last"))
    versions = Window.partitionBy("file_name").orderBy("uploaded_at", "upload_id")
    month_end = lambda c: F.last_day(c.cast("date"))
    known = (
        verdicts.where("accepted")
        .select("upload_id", month_end(F.col("uploaded_at")).alias("since"), month_end(F.lead("uploaded_at").over(versions)).alias("until"))
        .where("until is null or until > since")
    )
    signs = F.array(F.struct(F.col("since").alias("vintage"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("vintage"), F.lit(-1).alias("sign")))
    sums = per_upload.groupBy("upload_id", "period", "category").agg(F.sum("amount").alias("amount"), F.sum("n_rows").alias("n_rows"))
    changes = (
        sums.join(known, "upload_id")
        .select("period", "category", "amount", "n_rows", F.explode(signs).alias("s")).where("s.vintage is not null")
        .groupBy("period", "category", F.col("s.vintage").alias("vintage"))
        .agg(F.sum(F.coalesce("amount", F.lit(0)) * F.col("s.sign")).alias("amount"), F.sum(F.col("n_rows") * F.col("s.sign")).alias("n_rows"))
    )
    series = Window.partitionBy("period", "category").orderBy("vintage")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        "period", "category", "vintage", F.lead("vintage").over(series).alias("next"),
        F.sum("amount").over(so_far).cast("decimal(28,2)").alias("amount"), F.sum("n_rows").over(so_far).alias("n_rows"),
    ).where("n_rows > 0")
    # A state lasts until the month before the next change.
    lasts = F.coalesce(F.add_months("next", -1), F.col("last"))
    months = F.sequence(F.trunc("vintage", "month"), F.trunc(lasts, "month"), F.expr("interval 1 month"))
    return states.crossJoin(F.broadcast(end)).select(
        F.explode(months).alias("month"), "period", "category", "amount"
    ).select(F.last_day("month").alias("vintage"), "period", "category", "amount")
