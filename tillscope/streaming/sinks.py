"""Helpers for ``foreachBatch`` sinks: batch-keyed rows and idempotent writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.storage import overwrite_partitions, read_or_empty

__all__ = ["overwrite_partitions", "read_or_empty", "with_batch"]


def with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
