"""Tables that are kept version by version as new input arrives.

A version is published by writing one small state file after its data, so readers
of earlier versions keep working, and a run that breaks off leaves the last version
as it was.  Nothing is overwritten or deleted; old versions stay until the folder's
retention policy removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope import storage

# New input files that are read by name; with more of them, all files are read again.
MAX_NEW_FILES = 10_000
# Parts an additive table may have before they are joined into one.
MAX_PARTS = 50

HELD_SCHEMA = "upload_id bigint, digest string, periods array<date>"
FILES_SCHEMA = "path string, length bigint, modificationTime timestamp"


class StateLog:
    """The published states of a table, numbered from 1 on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path}/states"

    def read(self, version: int | None = None) -> dict | None:
        """The state of a version, by default the last; None if there is none."""
        states = storage.read_or_empty(self.spark, self.path, "state string, version int").coalesce(1)
        wanted = states if version is None else states.where(F.col("version") == version)
        row = wanted.agg(F.max(F.struct("version", "state")).alias("last")).first()["last"]
        return json.loads(row["state"]) | {"version": row["version"]} if row else None

    def publish(self, version: int, state: dict) -> dict:
        """Make a version the last one.  Fails if another run has published it."""
        row = self.spark.createDataFrame([(json.dumps(state),)], "state string")
        row.coalesce(1).write.parquet(f"{self.path}/version={version}")
        return state | {"version": version}


class MonthTable:
    """Rows with a ``period`` (month), of which a new version replaces whole months.

    A version's state tells which update wrote each month, so months that an update
    doesn't touch are shared by the versions before and after it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self.log = StateLog(spark, path)
        self.columns = StructType.fromDDL(schema).names

    def read(self, state: dict | None = None, periods: list[str] | None = None) -> DataFrame:
        """The rows of a version, given by its state (default: the last), of all months or some."""
        months = (state or self.log.read() or {"months": {}})["months"]
        folders = [f"{self.path}/data/written={w}/period={p}" for p, w in months.items() if periods is None or p in periods]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.select(*self.columns)

    def replace(self, last: dict | None, periods: list[str], rows: DataFrame, **about) -> dict:
        """Publish the version after ``last``, in which ``rows`` are all there is in
        ``periods``.  What ``about`` tells of the version is kept in its state."""
        last = last or {"months": {}, "version": 0}
        months = {p: w for p, w in last["months"].items() if p not in periods}
        if periods:
            name = f"u{uuid.uuid4().hex}"
            folder = f"{self.path}/data/written={name}"
            # Each task adds a file to its months, so no row is shuffled or sorted.
            with storage.side_by_side(self.spark):
                rows.write.partitionBy("period").parquet(folder)
            written = self.spark.read.schema(self.schema).parquet(folder).select(F.col("period").cast("string")).distinct()
            months |= {r["period"]: name for r in written.collect()}
        return self.log.publish(last["version"] + 1, {"months": months, **about})


class UploadTable(MonthTable):
    """Rows of a changing set of uploads.

    Each version records the uploads it holds, with a digest of their content.  An
    update finds the uploads that came, went or changed and rewrites only the months
    that those have rows in.
    """

    def held(self, state: dict | None) -> DataFrame:
        """``(upload_id, digest, periods)`` of the uploads in a version."""
        if not state:
            return self.spark.createDataFrame([], HELD_SCHEMA)
        return self.spark.read.schema(HELD_SCHEMA).parquet(state["held"])

    def changes(self, before: dict | None, after: dict) -> DataFrame:
        """``(upload_id, periods)`` of the uploads that differ between two versions, with
        the months they have rows in before or after."""
        if not before:
            return self.held(after).select("upload_id", "periods")
        return storage.materialize(_differing(self.held(before), self.held(after)))

    def update(self, source: str, held: Callable[[], DataFrame], rows: Callable[[DataFrame, list[str]], DataFrame]) -> dict:
        """Bring the table up to ``held()`` and return the state of the last version.

        ``rows`` gives the rows of listed uploads, all of which lie in the listed
        months.  ``source`` identifies the input: while it stays the same nothing is
        done, and where it changes but no upload does, no month is written.
        """
        last = self.log.read()
        if last and last["source"] == source:
            return last
        now, folder = storage.materialize_at(held(), self.spark)
        changed = self.changes(last, {"held": folder})
        periods = months_of(changed)
        both = None
        if periods and not last:
            both = rows(now.select("upload_id"), periods).select(*self.columns)
        elif periods:
            come = storage.materialize(now.join(changed, "upload_id", "left_semi").select("upload_id"))
            kept = self.read(last, periods).join(changed, "upload_id", "left_anti")
            both = rows(come, periods).select(*self.columns).unionByName(kept)
        return self.replace(last, periods, both, source=source, held=folder)


def months_of(changed: DataFrame) -> list[str]:
    """The distinct months in ``periods``, as text: a few hundred at most."""
    return [r["p"].isoformat() for r in changed.select(F.explode("periods").alias("p")).distinct().collect()]


def _differing(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select("upload_id", F.col("digest").alias("old"), F.col("periods").alias("old_periods"))
    none = F.array().cast("array<date>")
    return old.join(after, "upload_id", "full").where(~F.col("old").eqNullSafe(F.col("digest"))).select(
        "upload_id", F.array_union(F.coalesce("old_periods", none), F.coalesce("periods", none)).alias("periods")
    )


def additive_tables(
    spark: SparkSession, path: str, source: str, source_schema: str, builds: dict[str, Callable[[DataFrame], DataFrame]]
) -> dict[str, DataFrame]:
    """Each of ``builds`` applied to a Parquet table that grows by files.

    They must be additive: results for two sets of files, put together, serve like the
    result for all of them (sums that readers sum again).  Only new files are read; if
    a file was changed or removed, all are.
    """
    log, current = StateLog(spark, path), storage.input_fingerprint(spark, [source])
    last = log.read()
    if last is None or last["source"] != current:
        listing, listed = storage.materialize_at(storage.list_files(spark, [source]), spark)
        table, parts = spark.read.schema(source_schema).parquet(source), []
        if last:
            seen = spark.read.schema(FILES_SCHEMA).parquet(last["files"])
            both = seen.withColumn("old", F.lit(True)).join(listing.withColumn("new", F.lit(True)), seen.columns, "full")
            odd = both.where("old is null or new is null").limit(MAX_NEW_FILES + 1).collect()
            if len(odd) <= MAX_NEW_FILES and not any(r["old"] for r in odd):
                table, parts = spark.read.schema(source_schema).parquet(*[r["path"] for r in odd]), last["parts"]
        added = {name: build(table) for name, build in builds.items()}
        if len(parts) >= MAX_PARTS:
            joined = {n: df.unionByName(spark.read.schema(df.schema).parquet(*[p[n] for p in parts])) for n, df in added.items()}
            added, parts = joined, []
        part = {name: storage.materialize_at(df, spark)[1] for name, df in added.items()}
        schemas = {name: df.schema.json() for name, df in added.items()}
        state = {"source": current, "files": listed, "parts": [*parts, part], "schemas": schemas}
        last = log.publish((last or {"version": 0})["version"] + 1, state)
    return {
        name: spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*[p[name] for p in last["parts"]])
        for name, schema in last["schemas"].items()
    }
