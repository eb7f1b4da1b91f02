"""Steps that must not gather in one task, or move more often than needed, what grows with the input."""

from pyspark.sql import functions as F

from boletim.plans import series
from boletim.sources.tables import read_table
from boletim.storage import fresh_database, stored_copy
from boletim.streaming import ingest, views
from tests.conftest import data_root


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_state_versions_are_computed_in_parallel(spark, scratch_dir):
    tasks = spark.range(0, 400, 1, 4).select(F.spark_partition_id().alias("task"), F.lit("2021-01-01").alias("data"))
    written = views.next_version(tasks, tasks.select("data").distinct(), f"{scratch_dir}/state", 0)
    assert written.select("task").distinct().count() == 4


def test_anomalies_sort_each_series_once(spark):
    found = plan(series.reporting_anomaly_detection(read_table(spark, f"{data_root()}/sf0.001", "painel")))
    assert len([line for line in found.split("== Initial Plan ==")[0].splitlines() if " Sort [grain" in line and "_day" in line]) == 1
    assert "_last_nz#" not in "".join(line for line in found.splitlines() if " Sort [" in line)


def test_topic_merges_move_stored_rows_once(spark, scratch_dir, monkeypatch):
    copies = []
    monkeypatch.setattr(ingest, "stored_copy", lambda rows, name: copies.append(plan(rows)) or stored_copy(rows, name))
    table = f"{fresh_database('topic_once')}.t"
    rows = spark.range(50).select("id", (F.col("id") % 5).alias("day"), F.lit(1).alias("timestamp"))
    for add in (0, 1):
        new = rows.withColumn("timestamp", F.col("timestamp") + add)
        ingest.merge_partitioned(new, table, f"{scratch_dir}/t", ["id"], ["id", "timestamp", "day"], "day", [F.desc("timestamp")])
    assert "Exchange hashpartitioning(day#" in copies[0]
    assert spark.table(table).agg(F.count("*"), F.min("timestamp")).first() == (50, 2)
