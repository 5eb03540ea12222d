"""Derived tables follow their inputs; the size-checked broadcast falls back
to a shuffle join with the same result."""

from __future__ import annotations

from pyspark.sql import functions as F

from tables import header_row, sales_row, upload, write_tables
from tillscope import storage
from tillscope.plans import facts as jobs


def test_derived_table_is_rebuilt_when_an_input_changes(spark, tmp_path):
    folder = str(tmp_path / "in")
    write_tables(folder, [upload(1)], [sales_row(1, 1, 2023, 1, "A", "B", "SPE", 5)],
                 [header_row(1)])
    first = {r.category for r in jobs.cube(spark, folder).collect()}
    write_tables(folder, [upload(1)], [sales_row(1, 1, 2023, 1, "C", "B", "SPE", 5)],
                 [header_row(1)])
    second = {r.category for r in jobs.cube(spark, folder).collect()}
    assert (first, second) == ({"A"}, {"C"})


def test_derived_table_is_reused_while_inputs_are_unchanged(spark, tmp_path):
    src = tmp_path / "src.parquet"
    spark.range(3).write.parquet(str(src))
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(str(src)).withColumn("twice", F.col("id") * 2)

    out = str(tmp_path / "derived")
    a = storage.derived_table(spark, out, [str(src)], build)
    b = storage.derived_table(spark, out, [str(src)], build)
    assert len(calls) == 1
    assert sorted(a.collect()) == sorted(b.collect())
    assert b.columns == ["id", "twice"]


def test_shuffle_join_beyond_the_broadcast_bound(spark):
    ids = spark.range(0, 100, 3).withColumnRenamed("id", "upload_id")
    rows = spark.range(100).withColumnRenamed("id", "upload_id")
    small = storage.bounded_broadcast(ids, 1_000)
    large = storage.bounded_broadcast(ids, 0)
    a = rows.join(small, "upload_id", "left_semi")
    b = rows.join(large, "upload_id", "left_semi")
    assert sorted(a.collect()) == sorted(b.collect())
