"""Outbreak alerts per municipality, kept current from the update stream.

A day is *alarming* if the municipality's winning message reports at least ``rate`` new cases per
100,000 people.  An alert is a longest series of alarming days, each at most ``gap`` days after the one
before.

A stateful operator keeps each municipality's winning reports in the stream's own state and works out its
alerts again when a message arrives, so late and revised messages correct them.  State has no watermark:
no message is too late, and it grows by one small record per municipality and day.  The alerts themselves
are kept as changes per batch with a whole copy every ``COPY_EVERY`` batches, so a batch reads a bounded
number of folders.  An alert ends once the newest report day of any municipality lies more than ``gap``
days past it; that needs no message from the municipality itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from boletim.sinks.messages import MessageSink, publish_messages
from boletim.sources import messages as msgs
from boletim.storage import path_exists, shared_dir

ALARM_RATE = 25     # new cases a day per 100,000 people
ALARM_GAP = 14      # days
COPY_EVERY = 20     # batches
TOPIC = "alertas-surto"

# Days are numbered from 1970-01-01, stamps are microseconds.
REPORT = np.dtype([("day", "i4"), ("stamp", "i8"), ("partition", "i4"), ("offset", "i8"), ("alarming", "?"), ("new", "i8")])
ALERT_SCHEMA = "codmun long, newest_day int, first_day int, last_day int, alarm_days long, peak_new long"
ALERT_FIELDS = ["first_day", "last_day", "alarm_days", "peak_new"]


@dataclass(frozen=True)
class AlertTargets:
    """Folders of one deployment, all in shared storage."""
    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/alertas"

    @property
    def copies(self) -> str:
        return f"{self.root}/copias"

    @property
    def outbox(self) -> str:
        return f"{self.root}/mensagens"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def winning_reports(reports: np.ndarray) -> np.ndarray:
    """Per day the report with the latest stamp, then the greater partition, then offset; in order of days."""
    reports = reports[np.lexsort([reports[f] for f in ("offset", "partition", "stamp", "day")])]
    return reports[np.append(reports["day"][1:] != reports["day"][:-1], True)] if len(reports) else reports


def alerts_of(reports: np.ndarray, gap: int) -> list[tuple[int, int, int, int]]:
    """``(first_day, last_day, alarm_days, peak_new)`` of each alert in one municipality's winning reports."""
    alarming = reports[reports["alarming"]]
    if not len(alarming):
        return []
    series = np.split(alarming, np.flatnonzero(np.diff(alarming["day"]) > gap) + 1)
    return [(int(s["day"][0]), int(s["day"][-1]), len(s), int(s["new"].max())) for s in series]


def place_alerts(stream: DataFrame, rate: float, gap: int) -> DataFrame:
    """All alerts of each municipality that sent a message; one row without an alert if it has none."""
    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        reports = np.frombuffer(state.get[0], REPORT) if state.exists else np.empty(0, REPORT)
        for part in parts:
            fresh = np.empty(len(part), REPORT)
            for field in REPORT.names:
                fresh[field] = part[field].to_numpy()
            reports = winning_reports(np.concatenate([reports, fresh]))
        state.update((reports.tobytes(),))
        alerts = pd.DataFrame(alerts_of(reports, gap) or [(None,) * 4], columns=ALERT_FIELDS).astype("Int64")
        alerts.insert(0, "newest_day", int(reports["day"][-1]))
        alerts.insert(0, "codmun", key[0])
        yield alerts

    updates = msgs.valid_updates(msgs.classify_messages(stream))
    people = F.col("populacaoTCU2019")
    alarming = (people > 0) & (F.col("casosNovos").cast("decimal(20,0)") * 100_000 >= F.lit(Decimal(str(rate))) * people.cast("decimal(20,0)"))
    reports = updates.select(
        "codmun", F.unix_date("data").alias("day"), F.unix_micros("timestamp").alias("stamp"), "partition", "offset",
        F.coalesce(alarming, F.lit(False)).alias("alarming"), F.coalesce("casosNovos", F.lit(0)).alias("new"))
    return reports.groupBy("codmun").applyInPandasWithState(
        update, ALERT_SCHEMA, "reports binary", "update", GroupStateTimeout.NoTimeout)


def alerts_after(spark: SparkSession, targets: AlertTargets, batch_id: int) -> DataFrame:
    """The rows of every municipality as they stood after a batch: the last whole copy and the changes since."""
    copy = batch_id // COPY_EVERY * COPY_EVERY
    folders = [f"{targets.changes}/batch={b}" for b in range(copy, batch_id + 1)]
    rows = spark.read.option("basePath", targets.changes).parquet(*folders) if folders else None
    if copy:
        whole = spark.read.parquet(f"{targets.copies}/batch={copy}").withColumn("batch", F.lit(copy - 1))
        rows = whole.unionByName(rows)
    newest = F.max("batch").over(Window.partitionBy("codmun"))
    return rows.withColumn("_newest", newest).filter("batch = _newest").drop("batch", "_newest")


def with_status(rows: DataFrame, gap: int) -> DataFrame:
    """Alerts alone, with ``open``: whether the newest day of any municipality is at most ``gap`` days past them."""
    newest = rows.agg(F.max("newest_day").alias("_newest"))       # one row
    return (rows.filter("first_day IS NOT NULL").join(F.broadcast(newest))
            .select("codmun", *ALERT_FIELDS, (F.col("_newest") <= F.col("last_day") + gap).alias("open")))


def alert_messages(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """What to publish after a batch, keyed by municipality.

    An alert is published as ``open`` when it first appears, as ``closed`` when it ends or when a closed one is
    corrected, and as ``withdrawn`` when corrections leave no alert with its first day.  One that opens and ends
    within a batch is published once, as closed.  Days added to an open alert are not published.
    """
    state = F.when(F.col("open"), F.struct(F.lit("open").alias("status"), *[F.lit(None).cast("long").alias(f) for f in ALERT_FIELDS[1:]]))
    state = state.otherwise(F.struct(F.lit("closed").alias("status"), *[F.col(f).cast("long").alias(f) for f in ALERT_FIELDS[1:]]))
    keys = ["codmun", "first_day"]
    now = after.select(*keys, state.alias("now"))
    old = (before if before is not None else after.limit(0)).select(*keys, state.alias("old"))
    changed = now.join(old, keys, "full").filter(~F.col("now").eqNullSafe(F.col("old")))
    value = F.to_json(F.struct(
        "codmun", F.date_from_unix_date("first_day").alias("first_day"),
        F.coalesce("now.status", F.lit("withdrawn")).alias("status"),
        F.date_from_unix_date(F.col("now.last_day").cast("int")).alias("last_day"), "now.alarm_days", "now.peak_new"))
    return changed.select(F.lit(TOPIC).alias("topic"), F.col("codmun").cast("string").cast("binary").alias("key"), value.alias("value"))


def run_outbreak_alerts(stream: DataFrame, targets: AlertTargets, rate: float = ALARM_RATE, gap: int = ALARM_GAP) -> None:
    """Keep the alerts current and publish their changes, to the end of the available input.

    Every write replaces the folder of its own batch, so a batch repeated after a stop leaves the same.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{targets.changes}/batch={batch_id}")
        if batch_id and batch_id % COPY_EVERY == 0:
            alerts_after(spark, targets, batch_id - 1).write.mode("overwrite").parquet(f"{targets.copies}/batch={batch_id}")
        before = with_status(alerts_after(spark, targets, batch_id - 1), gap) if batch_id else None
        after = with_status(alerts_after(spark, targets, batch_id), gap)
        publish_messages(alert_messages(before, after), MessageSink.files(f"{targets.outbox}/batch={batch_id}"), mode="overwrite")

    shared_dir(stream.sparkSession)
    (place_alerts(stream, rate, gap).writeStream.outputMode("update").foreachBatch(publish)
     .option("checkpointLocation", targets.checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_outbreak_alerts(spark: SparkSession, targets: AlertTargets, gap: int = ALARM_GAP) -> DataFrame:
    """Every alert so far, one row each."""
    last = spark.read.parquet(targets.changes).agg(F.max("batch")).first()[0]
    rows = alerts_after(spark, targets, last) if last is not None else spark.createDataFrame([], ALERT_SCHEMA)
    return with_status(rows, gap).select(
        "codmun", F.date_from_unix_date("first_day").alias("first_day"), F.date_from_unix_date("last_day").alias("last_day"),
        "alarm_days", "peak_new", "open")


# ---------------------------------------------------------------- the same result in plain SQL

def _alerts_sql() -> str:
    from boletim.plans.sql_text import with_messages
    return with_messages(f"""
, alarming AS (
  SELECT codmun, data, casosNovos,
         coalesce(data - lag(data) OVER (PARTITION BY codmun ORDER BY data) > {ALARM_GAP}, true)::INT AS starts
  FROM win WHERE populacaoTCU2019 > 0 AND casosNovos::HUGEINT * 100000 >= {ALARM_RATE} * populacaoTCU2019::HUGEINT),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY codmun ORDER BY data) AS alert FROM alarming)
SELECT codmun, min(data) AS first_day, max(data) AS last_day, count(*)::BIGINT AS alarm_days, max(casosNovos) AS peak_new,
       (SELECT max(data) FROM upd) <= max(data) + {ALARM_GAP} AS open
FROM numbered GROUP BY codmun, alert""")


STREAM_OUTBREAK_ALERTS_SQL = _alerts_sql()
