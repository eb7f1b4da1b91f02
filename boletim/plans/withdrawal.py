"""Taking a faulty extract file back out of the stored panel.

The store keeps every file's version of each place-day beside the current panel, and marks those that
another file had replaced, since only they can ever come back.  Withdrawing a file first notes its name,
then puts the best remaining version in place wherever the file's row was current.  A place-day that no
other file holds stays as an empty mark, so that its day is rewritten like any other.  A run that was
stopped is simply repeated: it finds the rows still left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from boletim.operators.revisions import PLACE_KEYS, current_panel, file_versions, has_place
from boletim.plans.publish import place_day_id
from boletim.plans.series import CURRENT_COLUMNS
from boletim.schema import CORRECTION_FILE_PREFIX
from boletim.sinks.tables import attach_table, create_database, overwrite_partitions
from boletim.storage import shared_dir

REPORT_COLUMNS = [c for c in CURRENT_COLUMNS if c not in ("data", "arquivo")]
STORED_COLUMNS = ["place_day", *REPORT_COLUMNS, "arquivo", "removed", "data"]
WITHDRAWN_COLUMNS = ["grain", "codmun", "estado", "data", "action", "casos_before", "obitos_before",
                     "casos_after", "obitos_after", "arquivo_after"]


@dataclass(frozen=True)
class VersionedPanel:
    """Tables of a panel whose extract files can be withdrawn, with their files under ``root``."""

    database: str
    root: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


CURRENT, VERSIONS, WITHDRAWN = "painel_atual", "versoes", "arquivos_retirados"


def _write(rows: DataFrameWriter, store: VersionedPanel, name: str) -> None:
    rows.mode("overwrite").option("path", store.path(name)).saveAsTable(store.table(name))


def _best(versions: DataFrame) -> DataFrame:
    """The standing version of each place-day: the latest publication, then the greater file name."""
    return current_panel(versions, prefer=[F.col("arquivo").desc_nulls_last()])


def load_versions(panel: DataFrame, store: VersionedPanel) -> None:
    """Store the whole panel: each file's version of every place-day, and the current ones."""
    spark = panel.sparkSession
    create_database(spark, store.table(CURRENT))
    newest_first = Window.partitionBy(*PLACE_KEYS, "data").orderBy(F.col("publicado_em").desc_nulls_last(), F.col("arquivo").desc())
    versions = (file_versions(panel.filter(has_place())).withColumn("replaced", F.row_number().over(newest_first) > 1)
                .withColumn("place_day", place_day_id()).withColumn("removed", F.lit(False)))
    _write(versions.select(*STORED_COLUMNS, "replaced").write, store, VERSIONS)
    standing = spark.table(store.table(VERSIONS)).filter(~F.col("replaced")).select(*STORED_COLUMNS)
    _write(standing.hint("rebalance", "data").write.partitionBy("data"), store, CURRENT)


def read_standing(spark: SparkSession, store: VersionedPanel) -> DataFrame:
    """The current panel: one row per place and day that some file still holds."""
    attach_table(spark, store.table(CURRENT), store.path(CURRENT))
    return spark.table(store.table(CURRENT)).filter(~F.col("removed")).select(*CURRENT_COLUMNS)


def withdraw_file(spark: SparkSession, store: VersionedPanel, name: str) -> DataFrame:
    """Take one file out of the store; return what became of each place-day whose row it gave.

    Other place-days stay as they are, and days without a row of the file are not rewritten.
    Withdrawing the same file again finds nothing and changes nothing.
    """
    shared_dir(spark)
    for table in (CURRENT, VERSIONS):
        attach_table(spark, store.table(table), store.path(table))
    gone = spark.createDataFrame([(name,)], "arquivo string")
    if attach_table(spark, store.table(WITHDRAWN), store.path(WITHDRAWN)):
        gone = gone.join(spark.table(store.table(WITHDRAWN)), "arquivo", "left_anti")
    if not gone.isEmpty():
        gone.write.mode("append").option("path", store.path(WITHDRAWN)).saveAsTable(store.table(WITHDRAWN))
    current = spark.table(store.table(CURRENT))
    from_file = (F.col("arquivo") == name) & ~F.col("removed")
    before = current.filter(from_file)
    others = (spark.table(store.table(VERSIONS)).filter("replaced").join(spark.table(store.table(WITHDRAWN)), "arquivo", "left_anti")
              .join(before.select("place_day"), "place_day", "left_semi"))
    after = _best(others).select("place_day", F.struct(*REPORT_COLUMNS, "arquivo").alias("after"))
    changed = before.join(after, "place_day", "left").checkpoint(eager=True)
    stands = F.col("after").isNotNull()
    if not changed.isEmpty():
        replaced = changed.select(
            "place_day", *[F.when(stands, F.col(f"after.{c}")).otherwise(F.col(c) if c in ("grain", "codmun", "estado") else None).alias(c)
                           for c in REPORT_COLUMNS], F.col("after.arquivo").alias("arquivo"), (~stands).alias("removed"), "data")
        days = F.broadcast(changed.select("data").distinct())  # a calendar's worth of rows, however large the panel
        touched = current.join(days, "data", "left_semi")
        kept = touched.filter(~from_file).select(*STORED_COLUMNS)
        staged = kept.unionByName(replaced).checkpoint(eager=True)  # the table is never read and overwritten at once
        overwrite_partitions(staged.select(*current.columns).hint("rebalance", "data"), store.table(CURRENT))
    return changed.select(
        "grain", "codmun", "estado", "data", F.when(stands, "restored").otherwise("removed").alias("action"),
        F.col("casosAcumulado").alias("casos_before"), F.col("obitosAcumulado").alias("obitos_before"),
        F.col("after.casosAcumulado").alias("casos_after"), F.col("after.obitosAcumulado").alias("obitos_after"),
        F.col("after.arquivo").alias("arquivo_after"))


def latest_correction(panel: DataFrame) -> str | None:
    """The correction file with the greatest name."""
    return panel.filter(F.col("arquivo").startswith(CORRECTION_FILE_PREFIX)).agg(F.max("arquivo")).first()[0]


# ---------------------------------------------------------------- the same result in plain SQL

def _withdrawal_sql() -> str:
    from boletim.plans.sql_text import GRAIN_SQL, report_date_sql
    key = "grain, codmun, CASE WHEN codmun IS NULL THEN estado END, data"
    order = "publicado_em DESC NULLS LAST, arquivo DESC, casosAcumulado ASC NULLS FIRST, casosNovos ASC NULLS FIRST, obitosAcumulado ASC NULLS FIRST"
    return f"""
WITH dated AS (
  SELECT * REPLACE ({report_date_sql()} AS data), {GRAIN_SQL} AS grain FROM painel
  WHERE codmun IS NOT NULL OR estado IS NOT NULL OR trim(regiao) = 'Nacional'
), file AS (SELECT max(arquivo) AS name FROM painel WHERE starts_with(arquivo, '{CORRECTION_FILE_PREFIX}')
), before AS (
  SELECT * FROM dated WHERE data IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
), after AS (
  SELECT * FROM dated WHERE data IS NOT NULL AND arquivo <> (SELECT name FROM file)
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)
SELECT b.grain, b.codmun, b.estado, b.data, CASE WHEN a.data IS NULL THEN 'removed' ELSE 'restored' END AS action,
       b.casosAcumulado AS casos_before, b.obitosAcumulado AS obitos_before, a.casosAcumulado AS casos_after,
       a.obitosAcumulado AS obitos_after, a.arquivo AS arquivo_after
FROM before b LEFT JOIN after a ON a.grain = b.grain AND a.data = b.data AND a.codmun IS NOT DISTINCT FROM b.codmun
     AND (b.codmun IS NOT NULL OR a.estado IS NOT DISTINCT FROM b.estado)
WHERE b.arquivo = (SELECT name FROM file)"""


EXTRACT_WITHDRAWAL_SQL = _withdrawal_sql()
