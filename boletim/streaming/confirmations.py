"""Which update messages a later extract row confirmed, followed as both streams arrive.

A panel row confirms a message if it has its municipality and report day and was published after the message's
stamp, by at most ``wait``.  A stream-stream outer join finds them: both sides have a watermark and the wait bounds
their distance, so state holds only what can still match.  The watermark follows the slower stream, so a stream
that runs ahead waits for the other; after a restart it moves on once both have sent something new.  Rows may arrive up to ``DELAY`` behind the newest of their own stream.

Once its wait is over on both streams, an unmatched message comes out of the join without a confirmation.  Messages
still waiting are in no result of the join, so accepted messages are stored as they come, and the join reads those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.dates import report_date
from boletim.sources import messages as msgs

WAIT = "720 hours"
DELAY = "1 day"
POSITION = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = [*POSITION, "codmun", "data", "timestamp"]


@dataclass(frozen=True)
class ConfirmationTargets:
    """Folders of one deployment, all in shared storage."""
    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/aceitas"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/desfechos"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_panel_stream(spark: SparkSession, path: str) -> DataFrame:
    """The published panel under ``path`` (a folder or a pattern) as a stream."""
    return spark.readStream.schema("codmun long, data string, publicado_em timestamp").parquet(path)


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Usable messages with their position in the topic."""
    return msgs.valid_updates(msgs.classify_messages(messages)).select(*MESSAGE_COLUMNS)


def outcomes(accepted: DataFrame, panel: DataFrame, wait: str = WAIT, delay: str = DELAY) -> DataFrame:
    """One row per accepted message and confirming panel row, or one without ``confirmed_at`` once the wait is over."""
    sent = accepted.withWatermark("timestamp", delay)
    # State keeps its schema over restarts, so the stamp must count as never null also in a batch without panel rows.
    stamp = F.coalesce("publicado_em", F.timestamp_seconds(F.lit(0)))
    published = (panel.filter("codmun IS NOT NULL AND publicado_em IS NOT NULL")
                 .select(F.col("codmun").alias("_codmun"), report_date("data").alias("_data"), stamp.alias("confirmed_at"))
                 .filter("_data IS NOT NULL").withWatermark("confirmed_at", delay))
    confirms = F.expr(f"codmun = _codmun AND data = _data AND confirmed_at > timestamp AND confirmed_at <= timestamp + INTERVAL {wait}")
    return sent.join(published, confirms, "left_outer").select(*MESSAGE_COLUMNS, "confirmed_at")


def run_confirmations(messages: DataFrame, panel: DataFrame, targets: ConfirmationTargets, wait: str = WAIT, delay: str = DELAY) -> None:
    """Store accepted messages and their outcomes, each exactly once, to the end of the available input."""
    def store(rows: DataFrame, path: str, name: str) -> None:
        (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", targets.checkpoint(name))
         .trigger(availableNow=True).start().awaitTermination())

    usable = accepted_messages(messages)
    store(usable, targets.accepted, "accepted")
    # Parsing messages costs more than the join, so the join follows the stored ones, however long ago it last ran.
    stored = (messages.sparkSession.readStream.schema(usable.schema).option("maxFileAge", "36500d")
              .parquet(targets.accepted))
    store(outcomes(stored, panel, wait, delay), targets.outcomes, "outcomes")


def read_confirmations(spark: SparkSession, targets: ConfirmationTargets) -> DataFrame:
    """Every accepted message once, with the earliest publication that confirmed it, if any."""
    first = (spark.read.parquet(targets.outcomes).filter("confirmed_at IS NOT NULL")
             .groupBy(*POSITION).agg(F.min("confirmed_at").alias("confirmed_at")))
    return spark.read.parquet(targets.accepted).join(first, POSITION, "left").select(*MESSAGE_COLUMNS, "confirmed_at")


# ---------------------------------------------------------------- the same result in plain SQL

def _confirmations_sql() -> str:
    from boletim.plans.sql_text import report_date_sql, with_messages
    return with_messages(f"""
, sent AS (SELECT topic, "partition", "offset", (obj->>'codmun')::BIGINT AS codmun,
                  strptime(obj->>'data', '%Y-%m-%d')::DATE AS data, "timestamp" FROM msg WHERE reason IS NULL),
published AS (SELECT codmun, {report_date_sql()} AS data, publicado_em FROM painel)
SELECT s.topic, s."partition", s."offset", s.codmun, s.data, s."timestamp", min(p.publicado_em) AS confirmed_at
FROM sent s LEFT JOIN published p ON p.codmun = s.codmun AND p.data = s.data
  AND p.publicado_em > s."timestamp" AND p.publicado_em <= s."timestamp" + INTERVAL {WAIT}
GROUP BY ALL""")


STREAM_MESSAGE_CONFIRMATION_SQL = _confirmations_sql()
