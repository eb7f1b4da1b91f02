"""Merges and incremental loads are idempotent and equal the current panel."""

from pyspark.sql import functions as F

from boletim import jobs
from boletim.sources.tables import read_table
from boletim.storage import fresh_database
from tests.conftest import data_root


def source():
    return f"{data_root()}/odd"


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_storage_audit_counts_every_row(spark):
    audit = jobs.storage_audit(spark, source())
    total = read_table(spark, source(), "painel").count()
    assert audit.agg(F.sum("rows")).first()[0] == total
    assert audit.filter("files < 1 or bytes <= 0").count() == 0


def test_schema_inference_types(spark):
    got = {r.name: r.type for r in jobs.csv_schema_inference(spark, source()).collect()}
    assert got["regiao"] == "string" and got["coduf"] == "int" and len(got) == 17


def test_publish_rerun_fails_unless_overwrite(spark, scratch_dir):
    from boletim.plans import publish
    from boletim.sinks.messages import MessageSink
    panel = read_table(spark, f"{data_root()}/sf0.001", "painel")
    db = fresh_database("publish")

    def targets(overwrite):
        return publish.PublishTargets(db, f"{scratch_dir}/m", f"{scratch_dir}/p", MessageSink.files(f"{scratch_dir}/k"),
                                      overwrite=overwrite)
    first = publish.run_pipeline(panel, targets(False)).collect()
    import pytest
    with pytest.raises(Exception):
        publish.run_pipeline(panel, targets(False))
    again = publish.run_pipeline(panel, targets(True)).collect()
    assert first == again
    assert spark.read.parquet(f"{scratch_dir}/p/Incidencia").count() == 1
    assert {r.topic for r in spark.read.parquet(f"{scratch_dir}/k").select("topic").collect()} == set(
        publish.DEATH_TOPICS.values())
