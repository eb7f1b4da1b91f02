"""One current municipal panel from both sources: published extracts and the update topic.

Both are merged into one table partitioned by report day.  Per municipality and day the latest row
stands, whichever source it came from, so neither batches nor restarts change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators.revisions import municipal, with_report_date
from boletim.schema import COUNTERS
from boletim.streaming.ingest import StreamTargets, merge_partitioned
from boletim.sources import messages as msgs

EXTRACT, MESSAGE = "extrato", "mensagem"
VALUES = ["estado", "municipio", "populacaoTCU2019", *COUNTERS]
STORED = ["codmun", "source", "moment", *VALUES, "partition", "offset", "data"]


def latest_of_both() -> list[Column]:
    """Latest moment first; then an extract row before messages, of these the greater partition, then offset."""
    return [F.col("moment").desc_nulls_last(), F.col("source").asc(), F.col("partition").desc(), F.col("offset").desc(),
            *[F.col(c).asc_nulls_first() for c in VALUES]]


def _merge(rows: DataFrame, targets: StreamTargets) -> None:
    merge_partitioned(rows.select(*STORED), targets.panel_table, targets.panel_path, ["codmun", "data"], STORED, order=latest_of_both())


def load_extracts(panel: DataFrame, targets: StreamTargets) -> None:
    """Merge the published municipal rows into the table."""
    rows = with_report_date(municipal(panel)).filter(F.col("data").isNotNull())
    _merge(rows.select("*", F.lit(EXTRACT).alias("source"), F.col("publicado_em").alias("moment"),
                       F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset")), targets)


def run_topic(stream: DataFrame, targets: StreamTargets) -> None:
    """Merge the usable messages into the same table, to the end of the available input; quarantine the others."""
    def run(batch: DataFrame, batch_id: int) -> None:
        classified = msgs.classify_messages(batch).persist()
        try:
            msgs.quarantine_view(classified).write.mode("overwrite").parquet(f"{targets.quarantine_path}/batch={batch_id}")
            _merge(msgs.valid_updates(classified).select("*", F.lit(MESSAGE).alias("source"), F.col("timestamp").alias("moment")), targets)
        finally:
            classified.unpersist()
    (stream.writeStream.foreachBatch(run).option("checkpointLocation", targets.checkpoint("merged"))
     .trigger(availableNow=True).start().awaitTermination())


def read_merged(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """The current row of every municipality and day, with its source."""
    return spark.table(targets.panel_table).select("codmun", "data", "source", "moment", *VALUES)


# ---------------------------------------------------------------- the same result in plain SQL

def _merged_sql() -> str:
    from boletim.plans.sql_text import report_date_sql, with_messages
    values = ", ".join(VALUES)
    return with_messages(f"""
, both_sources AS (
  SELECT codmun, {report_date_sql()} AS data, '{EXTRACT}' AS source, publicado_em AS moment, {values},
         NULL AS "partition", NULL AS "offset" FROM painel WHERE codmun IS NOT NULL
  UNION ALL SELECT codmun, data, '{MESSAGE}', "timestamp", {values}, "partition", "offset" FROM upd)
SELECT codmun, data, source, moment, {values} FROM both_sources WHERE data IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codmun, data ORDER BY moment DESC NULLS LAST, source, "partition" DESC, "offset" DESC,
                           {', '.join(f'{c} ASC NULLS FIRST' for c in VALUES)}) = 1""")


EXTRACT_TOPIC_MERGE_SQL = _merged_sql()
