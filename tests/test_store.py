"""Withdrawing files from the stored panel, and compacting it: stops and second runs included."""

import functools

import pytest
from pyspark.sql import functions as F

from boletim import jobs
from boletim.plans import withdrawal
from boletim.sources.tables import read_table
from boletim.storage import fresh_database
from tests.compare import canon_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def panel(spark):
    return read_table(spark, f"{data_root()}/sf0.001", "painel")


def test_a_withdrawn_file_was_never_loaded(spark, panel, scratch_dir, monkeypatch):
    store = withdrawal.VersionedPanel(fresh_database("withdrawn"), f"{scratch_dir}/all")
    without = withdrawal.VersionedPanel(fresh_database("without"), f"{scratch_dir}/without")
    names = [r.arquivo for r in panel.select("arquivo").distinct().orderBy("arquivo").collect()]
    gone = [withdrawal.latest_correction(panel), names[0]]
    withdrawal.load_versions(panel, store)
    withdrawal.load_versions(panel.filter(~F.col("arquivo").isin(gone)), without)
    assert withdrawal.withdraw_file(spark, store, gone[0]).filter("action = 'restored'").count() > 0

    # A run that stops after the file is noted as withdrawn changes no row; the next one does the work.
    before = canon_rows(withdrawal.read_standing(spark, store).collect())
    with monkeypatch.context() as m:
        m.setattr(withdrawal, "overwrite_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdrawal.withdraw_file(spark, store, gone[1])
    assert canon_rows(withdrawal.read_standing(spark, store).collect()) == before
    assert withdrawal.withdraw_file(spark, store, gone[1]).filter("action = 'removed'").count() > 0
    standing = canon_rows(withdrawal.read_standing(spark, store).collect())
    assert standing == canon_rows(withdrawal.read_standing(spark, without).collect())
    assert withdrawal.withdraw_file(spark, store, gone[1]).count() == 0
    assert canon_rows(withdrawal.read_standing(spark, store).collect()) == standing


def test_only_replaced_versions_are_searched_for_a_withdrawn_file(spark, panel, scratch_dir, monkeypatch):
    store = withdrawal.VersionedPanel(fresh_database("replaced"), f"{scratch_dir}/all")
    one = panel.filter("codmun IS NOT NULL").limit(1).withColumn("data", F.lit("2021-01-01"))

    def version(file, published, cases):  # made-up extract rows of one municipality and day
        stamp = F.lit(published).cast("timestamp")
        return one.withColumn("arquivo", F.lit(file)).withColumn("publicado_em", stamp).withColumn("casosAcumulado", F.lit(cases).cast("bigint"))
    rows = [version("a", "2021-01-02", 1), version("b", "2021-01-03", 2), version("b", "2021-01-03", 2), version("b", None, 9),
            version("c", "2021-01-03", 3), version(None, "2021-01-09", 4), version("c", "2021-01-03", 5).withColumn("data", F.lit("?"))]
    withdrawal.load_versions(functools.reduce(lambda x, y: x.unionByName(y), rows), store)
    searched, best = [], withdrawal._best
    monkeypatch.setattr(withdrawal, "_best", lambda found: searched.append(sorted(r.arquivo for r in found.collect())) or best(found))
    got = [withdrawal.withdraw_file(spark, store, name).first() for name in ("c", "b", "a")]
    assert [(r.action, r.casos_before, r.casos_after, r.arquivo_after) for r in got] == [
        ("restored", 3, 2, "b"), ("restored", 2, 1, "a"), ("removed", 1, None, None)]
    assert searched == [["a", "b"], ["a"], []]
    kept = spark.table(store.table(withdrawal.VERSIONS)).filter("replaced")
    assert sorted(r.arquivo for r in kept.collect()) == ["a", "b"]


def data_files(spark, table):
    return {r.f for r in spark.table(table).select(F.col("_metadata.file_path").alias("f")).distinct().collect()}


def test_compaction_query_counts_every_row(spark):
    source = f"{data_root()}/odd"
    got = jobs.panel_store_compaction(spark, source).toPandas()
    panel = read_table(spark, source, "painel")
    want = panel.groupBy(F.when(F.col("municipio") != "", F.col("municipio")).alias("municipio")).agg(
        F.count("*").alias("rows"), F.count_distinct("arquivo").alias("extracts")).toPandas()
    both = got.merge(want, on="municipio", suffixes=("", "_want"))
    assert len(both) == len(got) == len(want)
    assert (both.rows == both.rows_want).all() and (both.files_before >= both.extracts).all() and (both.files_after == 1).all()
