"""The physical plans prune columns, aggregate partially and avoid needless shuffles."""

from boletim import jobs
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def source():
    return f"{data_root()}/sf0.001"


def test_indicator_reads_only_its_columns(spark):
    text = plan(jobs.incidence(spark, source()))
    assert "ReadSchema: struct<populacaoTCU2019:bigint,casosAcumulado:bigint>" in text


def test_regional_summary_aggregates_partially(spark):
    text = plan(jobs.regional_summary(spark, source()))
    assert "partial_max" in text


def test_current_panel_collapses_repeats_before_the_shuffle(spark):
    text = jobs.panel_current_revision(spark, source())._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_series_shuffle_by_place_day_then_place(spark):
    text = plan(jobs.moving_average_7d(spark, source()))
    assert text.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(grain" in text


def test_top_k_per_state_limits_before_the_shuffle(spark):
    df = jobs.top_places_per_state_latest(spark, source())
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_copies_of_a_top_row_do_not_gather(spark, monkeypatch):
    from pyspark.sql import functions as F
    from boletim.operators.relational import first_distinct
    rows = spark.range(20_000, numPartitions=8).select(F.greatest("id", F.lit(15_000)).alias("a"), F.lit(None).cast("string").alias("b"))
    sent, collect = [], type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda df: sent.append(collect(df)) or sent[-1])
    top = first_distinct(rows, [F.col("a").asc()], 5)
    assert [tuple(r) for r in collect(top)] == [(i + 1, 15_000 + i, None) for i in range(5)]
    assert len(sent) == 2 and max(map(len, sent)) <= 20


def test_partition_read_prunes_partitions(spark):
    df = jobs.partition_read(spark, source())
    text = plan(df)
    assert "PartitionFilters: [isnotnull(municipio" in text
    assert df.count() > 0


def test_messages_are_parsed_once_however_many_fields_are_checked(spark):
    from boletim.schema import MESSAGE_SCHEMA
    from boletim.sources.messages import classify_messages, quarantine_view, valid_updates
    good = bytearray(b'{"codmun": 1, "data": "2021-01-01", "casosNovos": "7"}')
    # made-up messages: one sent twice, then one without a value, an empty one and one that is not UTF-8
    rows = [("t", 0, i, None, 0, None, value) for i, value in enumerate([good, good, None, bytearray(), bytearray(b"\xff")])]
    classified = classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    updates, failing = valid_updates(classified), quarantine_view(classified)
    assert [(r.offset, r.codmun, r.casosNovos) for r in updates.orderBy("offset").collect()] == [(0, 1, 7), (1, 1, 7)]
    assert {r.offset: r.reason for r in failing.collect()} == {2: "bad_json", 3: "bad_json", 4: "bad_encoding"}
    for found in (updates, failing):  # the fields, and whether anything follows the object
        assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 3
