"""Exactly-once storage for ``foreachBatch`` jobs.

Each micro-batch writes its outputs into ``<root>/<table>/batch_id=<n>`` and
then a commit marker ``<root>/_commits/batch_id=<n>``, written last.  Readers
use only committed batches, and a batch that is already committed is skipped
when Spark replays it after a failure, so additive outputs are applied once.
Everything is written with Spark itself, so the same code runs on any
filesystem the cluster can reach.

Compaction folds the committed batches up to ``k`` of a table into
``<root>/<table>/_base_upto_<k>`` and then writes the marker
``<root>/_compactions/upto=<k>``.  From then on readers take the base plus
the batches after ``k``, so what a batch reads stays bounded however long the
job runs.  A crash before the marker leaves the previous state in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMPACTIONS = "_compactions"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class BatchStore:
    """Per-batch tables under ``root`` with commit markers."""

    def __init__(self, spark: SparkSession, root: str, query_id: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.query_id = query_id
        self._seen: set[str] = set()

    def exists(self, path: str) -> bool:
        """Whether ``path`` holds a table; folders only ever appear, so a yes is remembered."""
        if path in self._seen:
            return True
        if _exists(self.spark, path):
            self._seen.add(path)
            return True
        return False

    def bind(self, checkpoint: str) -> None:
        """Tie the store to one streaming checkpoint, and refuse another.

        Batch ids restart at 0 with a new checkpoint; with the old store they
        would be taken for batches already committed and skipped.
        """
        marker = self.path("_checkpoint")
        if self.exists(marker):
            bound = self.spark.read.parquet(marker).first().checkpoint
            if bound != checkpoint:
                raise RuntimeError(f"store {self.root} belongs to checkpoint {bound}, not {checkpoint}")
            return
        self.spark.createDataFrame([(checkpoint,)], "checkpoint string").write.mode("overwrite").parquet(marker)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def committed(self) -> DataFrame | None:
        """One row per committed batch: ``batch_id, query_id, committed_at``."""
        if not self.exists(self.path(COMMITS)):
            return None
        return self.spark.read.parquet(self.path(COMMITS))

    def is_committed(self, batch_id: int) -> bool:
        upto = self.compacted_upto()
        if upto is not None and batch_id <= upto:
            return True
        commits = self.committed()
        if commits is None:
            return False
        rows = commits.filter(F.col("batch_id") == F.lit(batch_id)).select("query_id").collect()
        if rows and self.query_id and rows[0].query_id not in ("", self.query_id):
            raise RuntimeError("the store was committed by another query; use a fresh store or checkpoint")
        return bool(rows)

    def write(self, batch_id: int, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write one batch's rows of ``table``; rewriting an uncommitted batch replaces it.

        ``partition_by`` lays the batch out in folders by those columns, so
        readers that filter on them skip the rest.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/batch_id={batch_id}")

    def commit(self, batch_id: int) -> None:
        marker = self.spark.createDataFrame(
            [(self.query_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "query_id string, committed_at timestamp",
        )
        marker.write.mode("overwrite").parquet(f"{self.path(COMMITS)}/batch_id={batch_id}")

    def compacted_upto(self) -> int | None:
        """The last batch folded into the bases, or None before any compaction."""
        if not self.exists(self.path(COMPACTIONS)):
            return None
        row = self.spark.read.parquet(self.path(COMPACTIONS)).agg(F.max("upto").alias("k")).first()
        return None if row is None or row.k is None else int(row.k)

    def read(self, table: str, schema: str | None = None) -> DataFrame | None:
        """Rows of ``table`` from committed batches (with ``batch_id``), or None before any.

        After a compaction the table's base stands for every batch up to its
        mark, and its rows carry that mark as ``batch_id``; tables that are not
        folded (append-only logs) keep all their batches.
        """
        commits = self.committed()
        upto = self.compacted_upto()
        base_path = f"{self.path(table)}/_base_upto_{upto}" if upto is not None else None
        has_base = base_path is not None and self.exists(base_path)
        has_batches = commits is not None and self.exists(self.path(table))
        if not has_base and not has_batches:
            if schema is None:
                return None
            return self.spark.createDataFrame([], f"{schema}, batch_id int")
        parts = []
        if has_batches:
            rows = self.spark.read.parquet(self.path(table))
            # one row per committed batch: small next to the batch contents
            rows = rows.join(F.broadcast(commits.select("batch_id")), "batch_id", "left_semi")
            if has_base:
                rows = rows.filter(F.col("batch_id") > F.lit(upto))
            parts.append(rows)
        if has_base:
            base = self.spark.read.parquet(base_path)
            parts = [base] + [p.select(*base.columns) for p in parts]
        out = parts[0]
        for more in parts[1:]:
            out = out.unionByName(more)
        return out

    def compact(self, folds: dict, upto: int, partition_by: dict[str, list[str]] | None = None) -> None:
        """Fold every committed batch up to ``upto`` of each table into a new base.

        ``folds`` maps a table to a function that reduces its rows (with
        ``batch_id``) to the rows that stand for them; ``None`` keeps the rows
        as they are.  ``partition_by`` keeps a table's folder layout in its
        base.  Bases are written first and the marker last.
        """
        for table, fold in folds.items():
            rows = self.read(table)
            if rows is None:
                continue
            rows = rows.filter(F.col("batch_id") <= F.lit(upto))
            folded = (fold(rows) if fold is not None else rows).withColumn("batch_id", F.lit(upto).cast("int"))
            writer = folded.write.mode("overwrite")
            layout = (partition_by or {}).get(table)
            if layout:
                writer = writer.partitionBy(*layout)
            writer.parquet(f"{self.path(table)}/_base_upto_{upto}")
        marker = self.spark.createDataFrame([(upto,)], "upto int")
        marker.write.mode("overwrite").parquet(f"{self.path(COMPACTIONS)}/upto={upto}")


def append_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Append rows whose ``key`` is not yet in the table at ``path``.

    Replaying the same rows adds nothing, so alert tables stay free of
    duplicates across reruns.
    """
    spark = rows.sparkSession
    if _exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*key), key, "left_anti")
    rows.dropDuplicates(key).write.mode("append").parquet(path)
