"""Upserting update messages into the panel, with quarantine and derived views.

Per micro-batch, usable messages are reduced to one winner per municipality
and day (latest producer timestamp, then partition, then offset) and merged
into a table partitioned by report day.  Only the days a batch touches are
read and rewritten, and the merge keeps the better of stored and incoming
rows, so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.sinks.tables import attach_table, create_database, overwrite_partitions
from boletim.sources import messages as msgs
from boletim.storage import stored_copy

def winner_order() -> list[Column]:
    """Latest producer timestamp first, then the greater partition, then the greater offset."""
    return [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]

UPDATE_COLUMNS = ["codmun", "regiao", "estado", "municipio", "populacaoTCU2019", "casosAcumulado",
                  "casosNovos", "obitosAcumulado", "obitosNovos", "timestamp", "partition", "offset", "data"]
RESULT_COLUMNS = ["codmun", "data", "regiao", "estado", "municipio", "populacaoTCU2019", "casosAcumulado",
                  "casosNovos", "obitosAcumulado", "obitosNovos", "timestamp", "partition", "offset"]


def pick_winners(updates: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key: the first in ``order`` (default: latest timestamp, partition, offset)."""
    w = Window.partitionBy(*keys).orderBy(*(order or winner_order()))
    return updates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_partitioned(batch: DataFrame, table: str, path: str, keys: list[str], columns: list[str],
                      partition: str = "data", order: list[Column] | None = None) -> DataFrame:
    """Merge the best row per key into a partitioned table; return the partitions that changed.

    ``columns`` lists the stored columns with ``partition`` last and ``order``
    ranks rows (default: latest timestamp, partition, offset).  Only the
    partitions the batch touches are read and rewritten.  Ties keep the
    stored row, so merging the same rows twice leaves the table unchanged.
    The merged partitions are copied to the shared folder first, so the
    table is never read and overwritten by the same job.
    """
    spark = batch.sparkSession
    order = order or winner_order()
    incoming = pick_winners(batch, keys, order).select(*columns)
    if not attach_table(spark, table, path):
        create_database(spark, table)
        incoming.hint("rebalance", partition).write.partitionBy(partition).option("path", path).saveAsTable(table)
        return spark.table(table).select(partition).distinct()
    stored = spark.table(table).select(*columns)
    touched = incoming.select(partition).distinct()
    both = (stored.join(touched, partition, "left_semi").withColumn("_src", F.lit(0))
            .unionByName(incoming.withColumn("_src", F.lit(1))))
    # Rows move once, by partition, which settles keys as well and leaves each partition in one file.
    within = [*keys, *({partition} - set(keys))]
    merged = stored_copy(pick_winners(both.repartition(partition), within, order + [F.col("_src").asc()]).select("_src", *columns), "merged")
    changed = merged.filter(F.col("_src") == 1).select(partition).distinct()
    if not changed.isEmpty():
        staged = merged.join(changed, partition, "left_semi").select(*columns)
        overwrite_partitions(staged, table)
    return changed


@dataclass(frozen=True)
class StreamTargets:
    """Tables and folders of one streaming deployment (all in shared storage)."""
    database: str
    root: str

    @property
    def panel_table(self) -> str:
        return f"{self.database}.painel_mensagens_atual"

    @property
    def panel_path(self) -> str:
        return f"{self.root}/painel_mensagens_atual"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarentena_mensagens"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


BatchHook = Callable[[DataFrame, int], None]


def ingest_batch(targets: StreamTargets, after: BatchHook | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` body: quarantine bad messages, merge winners, run ``after``.

    ``after`` receives the batch's usable updates and the batch id.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        classified = msgs.classify_messages(batch).persist()
        try:
            (msgs.quarantine_view(classified).write.mode("overwrite")
             .parquet(f"{targets.quarantine_path}/batch={batch_id}"))
            updates = msgs.valid_updates(classified)
            merge_partitioned(updates, targets.panel_table, targets.panel_path, ["codmun", "data"], UPDATE_COLUMNS)
            if after is not None:
                after(updates, batch_id)
        finally:
            classified.unpersist()
    return run


def run_ingest(stream: DataFrame, targets: StreamTargets, name: str = "ingest",
               after: BatchHook | None = None, available_now: bool = True) -> None:
    """Run the ingest stream (to the end of the available input when ``available_now``)."""
    writer = (stream.writeStream.foreachBatch(ingest_batch(targets, after))
              .option("checkpointLocation", targets.checkpoint(name)))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()


def read_ingested(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """The upserted panel: one row per municipality and day, the winning message."""
    return spark.table(targets.panel_table).select(*RESULT_COLUMNS)


def read_quarantine(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """Every quarantined message, across all batches."""
    return spark.read.parquet(targets.quarantine_path).select(
        "partition", "offset", "timestamp", "key", "value", "reason")


def run_quarantine_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Write failing messages to a Parquet quarantine folder as they arrive (exactly once)."""
    failing = msgs.quarantine_view(msgs.classify_messages(stream))
    query = (failing.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- the same results in plain SQL
# Whatever the batching and restarts, the final tables equal these statements.

def _ingest_sql() -> dict[str, str]:
    from boletim.plans.sql_text import with_messages
    return {
        "message_stream_ingest": with_messages(
            "SELECT " + ", ".join(f'"{c}"' for c in RESULT_COLUMNS) + " FROM win"),
        "message_quarantine": with_messages(
            'SELECT "partition", "offset", "timestamp", "key", "value", reason FROM msg WHERE reason IS NOT NULL'),
    }


SQL_STATEMENTS = _ingest_sql()
MESSAGE_STREAM_INGEST_SQL = SQL_STATEMENTS["message_stream_ingest"]
MESSAGE_QUARANTINE_SQL = SQL_STATEMENTS["message_quarantine"]
