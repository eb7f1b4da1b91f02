"""Continuously updated views over the update stream.

* ``latest per place`` -- a stateful streaming aggregate keeps, per
  municipality, its most recent day's winning message; the state store
  carries it across batches and restarts, and each batch's changed rows are
  merged into a table bucketed by municipality.
* ``state daily windows`` -- one-day windows on the report day with a
  15-day lateness limit: messages stamped more than 15 days after their day
  are dropped, winners are merged per municipality and day, totals are
  recomputed only for touched days, and a day's window is emitted once every
  topic partition seen so far has moved 15 days past it.
* ``death indicators`` -- the four death-group peaks over all winners, kept
  as per-day maxima so each batch only recomputes touched days; a message is
  published whenever an indicator's value changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.rates import scaled_ratio
from boletim.plans.publish import DEATH_TOPICS
from boletim.sinks.messages import MessageSink, publish_messages
from boletim.sources import messages as msgs
from boletim.storage import path_exists, shared_dir
from boletim.streaming.ingest import UPDATE_COLUMNS, StreamTargets, merge_partitioned, run_ingest

# ------------------------------------------------------------ latest report per municipality

LATEST_FIELDS = ["data", "timestamp", "partition", "offset", "casosAcumulado", "casosNovos",
                 "obitosAcumulado", "obitosNovos"]
LATEST_COLUMNS = ["codmun", "data", "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos",
                  "timestamp", "partition", "offset", "bucket"]


def latest_order() -> list[Column]:
    """Greatest report day first, then the winning message of that day."""
    return [F.col("data").desc(), F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]


def latest_state(stream: DataFrame, buckets: int = 64) -> DataFrame:
    """Streaming aggregate: per municipality the latest day's winning message.

    The maximum of ``(data, timestamp, partition, offset, ...)`` picks the
    greatest day and, within it, the winning message.
    """
    updates = msgs.valid_updates(msgs.classify_messages(stream))
    best = updates.groupBy("codmun").agg(F.max(F.struct(*LATEST_FIELDS)).alias("s"))
    return best.select("codmun", *[F.col(f"s.{f}").alias(f) for f in LATEST_FIELDS],
                       F.pmod(F.col("codmun"), F.lit(buckets)).cast("int").alias("bucket"))


def run_latest_per_place(stream: DataFrame, table: str, path: str, checkpoint: str) -> None:
    """Keep ``table`` (at ``path``) equal to each municipality's latest report, to the end of the input."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_partitioned(batch.select(*LATEST_COLUMNS), table, path, ["codmun"], LATEST_COLUMNS,
                          partition="bucket", order=latest_order())
    query = (latest_state(stream).writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest_per_place(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table: one row per municipality."""
    return spark.table(table).select("codmun", "data", "casosAcumulado", "casosNovos", "obitosAcumulado",
                                     "obitosNovos", "timestamp")


# ------------------------------------------------------------ daily state windows

LATENESS = "INTERVAL 15 DAYS"
WINDOW_COLUMNS = ["estado", "casos_novos", "obitos_novos", "places", "data"]


def day_start() -> Column:
    """Midnight UTC starting the report day, as an instant."""
    return F.timestamp_seconds(F.unix_date(F.col("data")).cast("bigint") * F.lit(86400))


def on_time(updates: DataFrame) -> DataFrame:
    """Updates stamped at most 15 days after midnight UTC starting their report day."""
    return updates.filter(F.col("timestamp") <= day_start() + F.expr(LATENESS))


@dataclass(frozen=True)
class WindowTargets:
    database: str
    root: str

    @property
    def winners(self) -> str:
        return f"{self.database}.vencedores_no_prazo"

    @property
    def totals(self) -> str:
        return f"{self.root}/totais"

    @property
    def final(self) -> str:
        return f"{self.root}/janelas_finais"

    @property
    def progress(self) -> str:
        return f"{self.root}/progresso"


def _daily_totals(winners: DataFrame) -> DataFrame:
    return winners.groupBy("estado", "data").agg(
        F.sum("casosNovos").alias("casos_novos"), F.sum("obitosNovos").alias("obitos_novos"),
        F.count(F.lit(1)).alias("places")).select(*WINDOW_COLUMNS)


def state_window_batch(targets: WindowTargets):
    """The ``foreachBatch`` body of the daily state windows."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        batch = batch.persist()
        try:
            updates = on_time(msgs.valid_updates(msgs.classify_messages(batch)))
            merge_partitioned(updates, targets.winners, f"{targets.root}/vencedores", ["codmun", "data"], UPDATE_COLUMNS)
            days = updates.select("data").distinct()
            touched = spark.table(targets.winners).join(days, "data", "left_semi")
            totals = next_version(_daily_totals(touched), days, targets.totals, batch_id)
            seen = batch.groupBy("topic", "partition").agg(F.max("timestamp").alias("max_ts"))
            seen.write.mode("overwrite").parquet(f"{targets.progress}/batch={batch_id}")
        finally:
            batch.unpersist()
        # The window of a day is final once every topic partition has moved 15 days past it; the slowest decides.
        horizon = (earlier_batches(spark, targets.progress, batch_id + 1).groupBy("topic", "partition")
                   .agg(F.max("max_ts").alias("max_ts")).agg(F.min("max_ts")).first()[0])
        if horizon is None:
            return
        final = totals.filter(day_start() + F.expr(LATENESS) < F.lit(horizon))
        emitted = earlier_batches(spark, targets.final, batch_id)
        if emitted is not None:
            final = final.join(emitted, [final.estado.eqNullSafe(emitted.estado), final.data == emitted.data],
                               "left_anti")
        final.write.mode("overwrite").parquet(f"{targets.final}/batch={batch_id}")
    return run


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` left under ``path``, with their ``batch``; None if there are none.

    A replayed batch thus sees the same as at its first run, whatever it wrote then.
    """
    if not path_exists(spark, path):
        return None
    found = spark.read.parquet(path)
    return found.filter(F.col("batch") < batch_id)


def next_version(fresh: DataFrame, touched: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the state after ``batch_id`` as a version of its own, and read it back.

    The state holds at most one row per state and day, so each version is whole: the rows of
    the previous one, but for the days in ``touched``, which ``fresh`` replaces.  No version is
    changed in place, so a stop midway loses nothing.
    """
    spark = fresh.sparkSession
    versions = earlier_batches(spark, path, batch_id)
    last = versions.agg(F.max("batch")).first()[0] if versions is not None else None
    if last is not None:
        kept = spark.read.parquet(f"{path}/batch={last}").join(touched, "data", "left_anti")
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    # Only the finished rows meet in one task, not what they are computed from.
    fresh.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return spark.read.parquet(f"{path}/batch={batch_id}")


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a state."""
    last = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    return spark.read.parquet(path if last is None else f"{path}/batch={last}")


def run_state_daily_windows(stream: DataFrame, targets: WindowTargets, checkpoint: str) -> None:
    """Maintain the daily state windows to the end of the available input."""
    query = (stream.writeStream.foreachBatch(state_window_batch(targets))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_state_daily_windows(spark: SparkSession, targets: WindowTargets) -> DataFrame:
    """Every window so far; the ones already final are also in ``targets.final``."""
    return latest_version(spark, targets.totals).select("estado", "data", "casos_novos", "obitos_novos", "places")


# ------------------------------------------------------------ death indicators

DAY_MAX_COLUMNS = ["Obitos_Acumulados", "Obitos_Novos", "Letalidade", "Mortalidade", "data"]


def _day_maxima(winners: DataFrame) -> DataFrame:
    let = scaled_ratio("obitosAcumulado", "casosAcumulado", 100, 5)
    mort = scaled_ratio("obitosAcumulado", "populacaoTCU2019", 100_000, 4)
    return winners.groupBy("data").agg(
        F.max("obitosAcumulado").alias("Obitos_Acumulados"), F.max("obitosNovos").alias("Obitos_Novos"),
        F.max(let).alias("Letalidade"), F.max(mort).alias("Mortalidade")).select(*DAY_MAX_COLUMNS)


def indicator_messages(day_maxima: DataFrame) -> DataFrame:
    """One message per death indicator from the per-day maxima: topic and JSON value."""
    peak = day_maxima.agg(*[F.max(c).alias(c) for c in DEATH_TOPICS])
    rows = [F.struct(F.lit(topic).alias("topic"), F.to_json(F.struct(F.col(name))).alias("value"))
            for name, topic in DEATH_TOPICS.items()]
    return peak.select(F.explode(F.array(*rows)).alias("m")).select("m.topic", "m.value")


@dataclass(frozen=True)
class DeathTargets:
    stream: StreamTargets

    @property
    def day_max(self) -> str:
        return f"{self.stream.root}/maximos"

    @property
    def published(self) -> str:
        return f"{self.stream.root}/publicado"

    @property
    def outbox(self) -> str:
        return f"{self.stream.root}/mensagens"


def death_indicator_hook(targets: DeathTargets):
    """Per batch: refresh touched days' maxima and publish the indicators that changed."""
    def after(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        shared_dir(spark)
        days = updates.select("data").distinct()
        winners = spark.table(targets.stream.panel_table).join(days, "data", "left_semi")
        current = indicator_messages(next_version(_day_maxima(winners), days, targets.day_max, batch_id))
        published = earlier_batches(spark, targets.published, batch_id)
        if published is not None:
            last = published.groupBy("topic").agg(F.max_by("value", "batch").alias("_last"))
            current = current.join(last, "topic", "left").filter(
                F.col("_last").isNull() | (F.col("_last") != F.col("value"))).select("topic", "value")
        out = current.checkpoint(eager=True)
        publish_messages(out.select("topic", F.lit(None).cast("binary").alias("key"), "value"),
                         MessageSink.files(f"{targets.outbox}/batch={batch_id}"), mode="overwrite")
        out.write.mode("overwrite").parquet(f"{targets.published}/batch={batch_id}")
    return after


def run_death_indicators(stream: DataFrame, targets: DeathTargets) -> None:
    """Ingest the stream and keep the death-group indicators current."""
    run_ingest(stream, targets.stream, name="death-indicators", after=death_indicator_hook(targets))


def read_death_indicators(spark: SparkSession, targets: DeathTargets) -> DataFrame:
    """The current value of each death-group indicator as its message."""
    return indicator_messages(latest_version(spark, targets.day_max))


# ---------------------------------------------------------------- the same results in plain SQL
# The final tables of the three views, stated over the whole topic at once.

def _views_sql() -> dict[str, str]:
    from boletim.plans.indicators import BY_NAME, _value_sql
    from boletim.plans.sql_text import with_messages
    out = {}
    out["stream_latest_per_place"] = with_messages("""
SELECT codmun, data, casosAcumulado, casosNovos, obitosAcumulado, obitosNovos, "timestamp" FROM win
QUALIFY row_number() OVER (PARTITION BY codmun ORDER BY data DESC) = 1""")
    out["stream_state_daily_windows"] = with_messages("""
, ontime AS (
  SELECT * FROM upd WHERE "timestamp" <= (data::TIMESTAMP AT TIME ZONE 'UTC') + INTERVAL 15 DAY
  QUALIFY row_number() OVER (PARTITION BY codmun, data
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT estado, data, sum(casosNovos)::BIGINT AS casos_novos, sum(obitosNovos)::BIGINT AS obitos_novos,
       count(*)::BIGINT AS places
FROM ontime GROUP BY estado, data""")
    parts = []
    for name, topic in DEATH_TOPICS.items():
        value = f"(SELECT max({_value_sql(BY_NAME[name])}) FROM win)"
        parts.append(f"SELECT '{topic}' AS topic, CASE WHEN {value} IS NULL THEN '{{}}' "
                     f"ELSE '{{\"{name}\":' || {value}::VARCHAR || '}}' END AS value")
    out["stream_death_indicators"] = with_messages("\n" + "\nUNION ALL ".join(parts))
    return out


SQL_STATEMENTS = _views_sql()
STREAM_LATEST_PER_PLACE_SQL = SQL_STATEMENTS["stream_latest_per_place"]
STREAM_STATE_DAILY_WINDOWS_SQL = SQL_STATEMENTS["stream_state_daily_windows"]
STREAM_DEATH_INDICATORS_SQL = SQL_STATEMENTS["stream_death_indicators"]
