"""Restarts, replays and refused reruns lose and repeat nothing."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from boletim.plans import publish
from boletim.sinks.messages import MessageSink
from boletim.sources.messages import classify_messages
from boletim.sources.tables import read_table
from boletim.sinks.tables import write_partitioned_table
from boletim.storage import fresh_database
from boletim.streaming import ingest, views
from tests.compare import canon_rows
from tests.conftest import data_root


def message(offset, day, stamp, codmun=1, deaths=5, text=None):
    """One made-up update message."""
    value = text if text is not None else json.dumps({
        "regiao": "Sul", "estado": "AA", "municipio": "Vila", "codmun": codmun, "data": day, "populacaoTCU2019": 1000,
        "casosAcumulado": 50, "casosNovos": 2, "obitosAcumulado": deaths, "obitosNovos": 1})
    return ("t", 0, offset, dt.datetime.fromisoformat(stamp), 0, None, value.encode())


def frame(spark, rows):
    from boletim.schema import MESSAGE_SCHEMA
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_stream_merge_finds_rows_whose_table_the_catalog_lost(spark, scratch_dir):
    targets = ingest.StreamTargets(fresh_database("lost_stream"), scratch_dir)
    run = ingest.ingest_batch(targets)
    run(frame(spark, [message(0, "2021-01-01", "2021-01-02"), message(1, "2021-01-02", "2021-01-03")]), 0)
    spark.sql(f"DROP TABLE {targets.panel_table}")
    run(frame(spark, [message(2, "2021-01-02", "2021-01-04", codmun=2)]), 1)
    assert ingest.read_ingested(spark, targets).count() == 3


def test_replayed_window_batch_keeps_its_final_windows(spark, scratch_dir):
    targets = views.WindowTargets(fresh_database("replay_windows"), scratch_dir)
    run = views.state_window_batch(targets)
    batches = [[message(0, "2021-01-01", "2021-01-02")],
               [message(1, "2021-03-01", "2021-03-02"), message(2, "2021-03-01", "2021-03-02", codmun=2)]]
    for i, rows in enumerate(batches):
        run(frame(spark, rows), i)
    final = canon_rows(spark.read.parquet(targets.final).collect())
    totals = canon_rows(views.read_state_daily_windows(spark, targets).collect())
    assert len(final) == 1 and len(totals) == 2
    run(frame(spark, batches[1]), 1)
    assert canon_rows(spark.read.parquet(targets.final).collect()) == final
    assert canon_rows(views.read_state_daily_windows(spark, targets).collect()) == totals


def test_replayed_death_batch_keeps_its_messages(spark, scratch_dir):
    targets = views.DeathTargets(ingest.StreamTargets(fresh_database("replay_deaths"), scratch_dir))
    run = ingest.ingest_batch(targets.stream, views.death_indicator_hook(targets))
    rows = frame(spark, [message(0, "2021-01-01", "2021-01-02", deaths=7)])
    run(rows, 0)
    sent = canon_rows(spark.read.parquet(targets.outbox).collect())
    assert len(sent) == 4
    run(rows, 0)
    assert canon_rows(spark.read.parquet(targets.outbox).collect()) == sent
    run(frame(spark, [message(1, "2021-01-05", "2021-01-06", deaths=9)]), 1)
    later = spark.read.parquet(targets.outbox).filter("batch = 1")
    assert {r.topic for r in later.collect()} == {"topic-obtidos_acumulados", "topic-letalidade", "topic-mortalidade"}


def test_a_value_must_be_one_json_object(spark):
    good = json.dumps({"codmun": 1, "data": "2021-01-01"})
    # made-up broken values, each with the reason it should get
    cases = [(good, None), (f"\n\t {good} \n", None), (good + "x", "bad_json"), (good + good, "bad_json"),
             (good + "," + good, "bad_json"), (good + "]", "bad_json"), (good + ',"b":{}', "bad_json"),
             (good.replace('"', "'"), "bad_json"), ("[1]", "bad_json"), ("7", "bad_json"), ("", "bad_json"),
             ("{}", "missing_field")]
    rows = frame(spark, [message(i, "", "2021-01-01", text=t) for i, (t, _) in enumerate(cases)])
    got = {r.offset: r.reason for r in classify_messages(rows).select("offset", "reason").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}


def test_text_table_returns_values_unchanged(spark, scratch_dir):
    rows = [("a", "  padded ", dt.datetime(2021, 1, 1, 1, 2, 3, 123456)), ("a", "two\nlines; \"quoted\"", None),
            ("b", "\\N", None), ("b", None, None), ("b", "", None), ("b", "back\\slash\\", None)]
    table = f"{fresh_database('text')}.t"
    source = spark.createDataFrame(rows, "k string, v string, at timestamp")
    write_partitioned_table(source, table, ["k"], f"{scratch_dir}/t", format="csv")
    assert canon_rows(spark.table(table).select("k", "v", "at").collect()) == canon_rows(source.collect())


def test_refused_rerun_leaves_every_output_unchanged(spark, scratch_dir):
    panel = read_table(spark, f"{data_root()}/sf0.001", "painel")
    database = fresh_database("refused")
    targets = publish.PublishTargets(database, f"{scratch_dir}/m", f"{scratch_dir}/p", MessageSink.files(f"{scratch_dir}/k"))
    publish.run_pipeline(panel.limit(500), targets)

    def outputs():
        return [canon_rows(f.collect()) for f in (
            spark.table(f"{database}.municipio"), spark.table(f"{database}.Recuperados"),
            spark.read.parquet(f"{scratch_dir}/p/Incidencia"), spark.read.parquet(f"{scratch_dir}/k"))]
    before = outputs()
    with pytest.raises(FileExistsError):
        publish.run_pipeline(panel, targets)
    assert outputs() == before


def test_streams_read_a_file_and_a_folder_alike(spark, scratch_dir):
    from boletim import jobs
    source = spark.read.parquet(f"{data_root()}/sf0.001/painel_mensagens.parquet")
    source.repartition(3).write.parquet(f"{scratch_dir}/painel_mensagens.parquet")
    folder, file = (jobs.message_quarantine(spark, d).select("partition", "offset", "reason") for d in (
        scratch_dir, f"{data_root()}/sf0.001"))
    assert canon_rows(folder.collect()) == canon_rows(file.collect())
    assert file.count() > 0


def test_long_silence_is_flagged_on_every_day(spark):
    from boletim.plans.series import reporting_anomaly_detection
    # a made-up municipality that reports 10 cases a day, then nothing for 60 days
    days = spark.range(100).select(
        F.lit("Sul").alias("regiao"), F.lit("AA").alias("estado"), F.lit("Vila").alias("municipio"), F.lit(1).cast("long").alias("codmun"),
        F.date_format(F.date_add(F.lit("2021-01-01"), F.col("id").cast("int")), "yyyy-MM-dd").alias("data"),
        F.when(F.col("id") < 40, 10).otherwise(0).cast("long").alias("casosNovos"), F.lit(0).cast("long").alias("obitosNovos"),
        F.lit("f").alias("arquivo"), F.lit("2021-06-01").cast("timestamp").alias("publicado_em"),
        *[F.lit(None).cast("long").alias(c) for c in ("casosAcumulado", "obitosAcumulado", "Recuperadosnovos",
                                                      "emAcompanhamentoNovos", "populacaoTCU2019")])
    assert reporting_anomaly_detection(days).filter("anomaly = 'zero_run'").count() == 60


def test_extracts_are_published_as_their_own_panel(spark):
    from boletim import jobs
    source = f"{data_root()}/sf0.001"
    got = [tuple(r) for r in jobs.extract_folder_publish_run(spark, source).collect()]
    rows = jobs.csv_extract_ingest(spark, source).toPandas()
    want = {i or "": (g["casosAcumulado"].max(), g["obitosAcumulado"].max(), str(g["data"].dropna().max()))
            for i, g in rows.fillna({"regiao": ""}).groupby("regiao")}
    assert {r[0] or "": r[1:] for r in got} == want
    assert [r[0] or "" for r in got] == sorted(want)


def test_history_rebuilds_the_panel_of_any_moment(spark):
    from boletim import jobs
    from boletim.operators.revisions import current_panel, has_place
    panel = read_table(spark, f"{data_root()}/odd", "painel")
    history = jobs.panel_revision_history(spark, f"{data_root()}/odd").cache()
    for moment in panel.selectExpr("percentile(unix_seconds(publicado_em), array(0.3, 0.9, 1.0))").first()[0]:
        at = F.timestamp_seconds(F.lit(int(moment)))
        valid = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        then = current_panel(panel.filter(has_place() & (F.col("publicado_em") <= at)))
        key = ["grain", "codmun", "data"]
        assert valid.count() == then.count()
        assert canon_rows(valid.select(*key, F.col("valid_from")).collect()) == canon_rows(then.select(*key, "publicado_em").collect())


def test_refreshes_from_an_early_start_equal_one_full_load(spark, scratch_dir):
    from boletim.operators.revisions import current_panel, has_place
    panel = read_table(spark, f"{data_root()}/sf0.001", "painel")
    start, early = panel.selectExpr("percentile_approx(publicado_em, 0.9)").first()[0], dt.datetime(2000, 1, 1)
    first = publish.refresh_dashboard_index(panel.filter(F.col("publicado_em") <= F.lit(start)), scratch_dir, since=early)
    loaded = {r.doc_id: r.document for r in first.collect()}
    loaded |= {r.doc_id: r.document for r in publish.refresh_dashboard_index(panel, scratch_dir).collect()}
    full = {r.doc_id: r.document for r in publish.refresh_dashboard_index(panel, f"{scratch_dir}/other", since=early).collect()}
    assert loaded == full and len(full) == current_panel(panel.filter(has_place())).count()
    assert publish.refresh_dashboard_index(panel, scratch_dir).count() == 0
    written = spark.read.text(f"{scratch_dir}/refresh=*")
    assert sorted(p for p in os.listdir(scratch_dir) if p.startswith("refresh")) == ["refresh=0", "refresh=1"]
    assert written.filter("value LIKE '{\"index\"%'").distinct().count() == len(full)


def test_a_slow_topic_partition_holds_windows_back(spark, scratch_dir):
    targets = views.WindowTargets(fresh_database("slow_partition"), scratch_dir)
    run = views.state_window_batch(targets)

    def on(partition, *args, **more):
        topic, _, *rest = message(*args, **more)
        return topic, partition, *rest
    run(frame(spark, [on(0, 0, "2021-01-01", "2021-01-02"), on(1, 0, "2021-01-01", "2021-01-02", codmun=2)]), 0)
    run(frame(spark, [on(0, 1, "2021-03-01", "2021-03-02")]), 1)  # partition 0 is weeks ahead
    run(frame(spark, [on(1, 1, "2021-01-01", "2021-01-05", codmun=3)]), 2)
    assert spark.read.schema("places long").parquet(targets.final).count() == 0
    run(frame(spark, [on(1, 2, "2021-03-01", "2021-03-02", codmun=3)]), 3)
    assert [r.places for r in spark.read.parquet(targets.final).collect()] == [3]
