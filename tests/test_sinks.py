"""File sinks: search-index bulk lines, Snappy Parquet folders and storage audits."""

import datetime as dt
import glob
import json
import os

import pytest

from boletim.plans import publish
from boletim.sinks.files import write_parquet_snappy
from boletim.sinks.tables import attach_table, catalog_audit, read_whole_table, storage_audit, write_partitioned_table
from boletim.sources.tables import read_table
from boletim.storage import LISTING_TASKS, LISTING_TASKS_KEY, PLAIN_LOCAL_FILES, fresh_database
from tests.compare import canon_rows
from tests.conftest import data_root


def test_bulk_file_pairs_actions_with_documents(spark, scratch_dir):
    panel = read_table(spark, f"{data_root()}/odd", "painel")
    docs = publish.search_index_export(panel, f"{scratch_dir}/bulk", index="painel").collect()
    lines = [line for f in sorted(glob.glob(f"{scratch_dir}/bulk/part-*")) for line in open(f, encoding="utf-8")]
    assert len(lines) == 2 * len(docs)
    pairs = [(json.loads(lines[i]), json.loads(lines[i + 1])) for i in range(0, len(lines), 2)]
    ids = set()
    for action, document in pairs:
        doc_id = action["index"]["_id"]
        assert action["index"]["_index"] == "painel"
        assert document.get("Regiao", "null") == doc_id
        ids.add(doc_id)
    assert len(ids) == len(docs)
    with pytest.raises(Exception):
        publish.search_index_export(panel, f"{scratch_dir}/bulk")


def test_snappy_parquet_folder(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "v int")
    write_parquet_snappy(df, f"{scratch_dir}/p")
    files = glob.glob(f"{scratch_dir}/p/*.parquet")
    assert files and all(".snappy." in f for f in files)
    with pytest.raises(Exception):
        write_parquet_snappy(df, f"{scratch_dir}/p")


def test_hot_partition_key_is_written_by_several_tasks(spark, scratch_dir):
    from pyspark.sql import functions as F
    # a made-up table where one key holds nearly every row
    df = spark.range(200000).select(F.when(F.col("id") < 190000, F.lit("hot")).otherwise(
        (F.col("id") % 7).cast("string")).alias("municipio"), F.col("id"), F.rand(3).alias("x"))
    keys = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxRecordsPerFile"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        table = f"{fresh_database('hot')}.t"
        write_partitioned_table(df, table, ["municipio"], f"{scratch_dir}/t")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    audit = {r.municipio: r for r in storage_audit(spark.table(table)).collect()}
    assert audit["hot"].rows == 190000
    assert audit["hot"].files > 1


def test_many_folders_are_listed_with_few_tasks(spark, scratch_dir):
    spark.conf.unset(LISTING_TASKS_KEY)
    table, folders = f"{fresh_database('folders')}.m", LISTING_TASKS + 50
    rows = spark.range(2 * folders).selectExpr("id", f"concat('place ', id % {folders}) AS municipio")
    spark.sparkContext.setJobGroup("folders", "store and read back")
    try:
        write_partitioned_table(rows, table, ["municipio"], f"{scratch_dir}/m")
        assert spark.table(table).distinct().count() == 2 * folders
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    told = spark.sparkContext.statusTracker()
    stages = [told.getStageInfo(s) for job in told.getJobIdsForGroup("folders") for s in told.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) <= LISTING_TASKS
    files = [name for _, _, names in os.walk(f"{scratch_dir}/m") for name in names if not name.endswith("_SUCCESS.crc")]
    assert len(files) >= folders and not [name for name in files if name.endswith(".crc")]
    assert all(spark.conf.get(key, None) is None for key in PLAIN_LOCAL_FILES)


def test_whole_tables_are_audited_without_scanning_them(spark, scratch_dir):
    # made-up names with characters that folder names escape, and keys that count as missing
    names = ["São João", "a/b=c", "100%25", " padded ", "", None]
    rows = spark.createDataFrame([(n, i % 2, i) for i, n in enumerate(names * 3)], "k string, n int, v int")
    table = f"{fresh_database('audited')}.t"
    write_partitioned_table(rows, table, ["k", "n"], f"{scratch_dir}/t")
    for by in (["k"], ["n", "k"]):
        audit = storage_audit(spark.table(table), by, table)
        assert "FileScan" not in audit._jdf.queryExecution().executedPlan().toString()
        assert audit.schema == storage_audit(spark.table(table), by).schema
        assert canon_rows(audit.collect()) == canon_rows(storage_audit(spark.table(table), by).collect())


def test_catalog_audit_counts_a_partitioned_table_without_scanning_it(spark, scratch_dir):
    database = fresh_database("counted")
    write_partitioned_table(spark.range(70).selectExpr("id", "CAST(id % 9 AS string) AS k"), f"{database}.t", ["k"],
                            f"{scratch_dir}/t")
    write_partitioned_table(spark.range(0).selectExpr("id", "'' AS k"), f"{database}.none", ["k"], f"{scratch_dir}/none")
    audit = catalog_audit(spark, database)
    assert "FileScan" not in audit._jdf.queryExecution().executedPlan().toString()
    assert {(r.table, r.type, r.rows) for r in audit.collect()} == {("t", "EXTERNAL", 70), ("none", "EXTERNAL", 0)}


def test_a_whole_table_is_read_without_a_scan_of_each_file(spark, scratch_dir):
    # made-up texts with quotes, separators and line breaks, which text files must give back as they were
    texts = ["a\rb", "a\r\nb", "\n", 'q"x', '"', '""', "\\", '\\"', ",", "  padded ", None, "", "\u0001x", "#c", "x\\"]
    rows = spark.createDataFrame([(t, i, dt.date(1, 1, 1), dt.datetime(2020, 1, 2, 3, 4, 5, 678), t, i % 2)
                                  for i, t in enumerate(texts * 2)], "t string, v int, d date, at timestamp, k string, n int")
    for kind in ("parquet", "csv"):
        table, path = f"{fresh_database('whole')}.t", f"{scratch_dir}/{kind}"
        write_partitioned_table(rows, table, ["k", "n"], path, format=kind)
        whole = read_whole_table(spark, table, ["k", "n"], path, kind)
        assert "FileScan" not in whole._jdf.queryExecution().executedPlan().toString()
        assert whole.schema == spark.table(table).schema
        assert canon_rows(whole.collect()) == canon_rows(spark.table(table).collect())
        assert canon_rows(whole.select("v", "t").collect()) == canon_rows(rows.select("v", "t").collect())


def test_a_failed_store_is_not_taken_for_a_complete_one(spark, scratch_dir):
    table = f"{fresh_database('failed')}.t"
    rows = spark.range(100).selectExpr("CAST(id % 9 AS string) AS k", "IF(id = 99, raise_error('made up'), id) AS v")
    with pytest.raises(Exception, match="made up"):
        write_partitioned_table(rows, table, ["k"], f"{scratch_dir}/t")
    assert not spark.catalog.tableExists(table) and not attach_table(spark, table, f"{scratch_dir}/t")
