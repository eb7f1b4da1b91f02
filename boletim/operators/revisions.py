"""Places, report dates and the current revision of the panel.

The panel mixes three grains: municipal rows (``codmun`` set), state rows
(``estado`` set) and the national series.  A *place* is ``codmun`` when set,
else ``estado`` when set, else the national series.  Extracts overlap and
correction files revise earlier reports, so the *current panel* keeps, per
place and report date, the row with the latest ``publicado_em``.

The current panel keeps the first row per place and day, which Spark plans
with a partial per-task limit, so repeated rows collapse before any shuffle.
A place then holds at most one current report per day, so the per-place
series windows downstream (latest report, gaps, moving averages,
corrections) are bounded by the date span however large the panel grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.dates import report_date
from boletim.schema import NATIONAL_REGION

# Columns that identify a place; ``state_key`` is estado only for state rows.
PLACE_KEYS = ["grain", "codmun", "state_key"]

# Order that makes the choice among tied revisions deterministic.
_TIE_BREAK = ["arquivo", "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos",
              "Recuperadosnovos", "emAcompanhamentoNovos", "populacaoTCU2019", "regiao",
              "estado", "municipio"]


def grain() -> Column:
    """``municipio`` for municipal rows, ``estado`` for state rows, else ``nacional``."""
    return (F.when(F.col("codmun").isNotNull(), F.lit("municipio"))
            .when(F.col("estado").isNotNull(), F.lit("estado"))
            .otherwise(F.lit("nacional")))


def is_national() -> Column:
    """Rows of the national series (no municipality, no state, region ``Nacional``)."""
    return (F.col("codmun").isNull() & F.col("estado").isNull()
            & (F.trim(F.col("regiao")) == F.lit(NATIONAL_REGION)))


def has_place() -> Column:
    """Rows that name a municipality or a state, or belong to the national series."""
    return F.col("codmun").isNotNull() | F.col("estado").isNotNull() | is_national()


def with_place(df: DataFrame) -> DataFrame:
    """Add ``grain`` and ``state_key`` (estado for state rows, else NULL)."""
    return (df.withColumn("grain", grain())
            .withColumn("state_key", F.when(F.col("codmun").isNull(), F.col("estado"))))


def with_report_date(df: DataFrame, column: str = "data") -> DataFrame:
    """Replace the raw report-date text with its calendar day (NULL when unreadable).

    A column that is already a date (a stored panel) is kept as it is.
    """
    if df.schema[column].dataType.simpleString() == "date":
        return df
    return df.withColumn(column, report_date(F.col(column)))


def tie_break(df: DataFrame) -> list[Column]:
    """Ordering that settles revisions published at the same instant."""
    return [F.col(c).asc_nulls_first() for c in _TIE_BREAK if c in df.columns]


def place_window() -> Window:
    return Window.partitionBy(*PLACE_KEYS)


def current_panel(painel: DataFrame, prefer: list[Column] | None = None) -> DataFrame:
    """One row per place and report date: the revision with the latest ``publicado_em``.

    Rows with an unreadable date are left out.  ``prefer`` orders rows
    published at the same instant before the built-in tie-break (a merge uses
    it to keep stored rows).  The result carries ``grain`` and ``state_key``.

    ``row_number() = 1`` per place and day is planned with a partial group
    limit before the shuffle, so repeats of one place-day collapse in every
    task first: even a group of copies holding a large share of the panel
    sends one row per task across the network.
    """
    dated = with_place(with_report_date(painel)).filter(F.col("data").isNotNull())
    w = Window.partitionBy(*PLACE_KEYS, "data").orderBy(
        F.col("publicado_em").desc_nulls_last(), *(prefer or []), *tie_break(painel))
    return dated.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def file_versions(painel: DataFrame) -> DataFrame:
    """Each extract file's own row for a place and report date: its latest publication.

    Rows without a file name are left out.  Repeats collapse in every task first, as in ``current_panel``.
    """
    dated = with_place(with_report_date(painel)).filter(F.col("data").isNotNull() & F.col("arquivo").isNotNull())
    w = Window.partitionBy(*PLACE_KEYS, "data", "arquivo").orderBy(F.col("publicado_em").desc_nulls_last(), *tie_break(painel))
    return dated.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_place(painel: DataFrame) -> DataFrame:
    """Each place's row with the greatest report date, of that day the latest publication.

    One window per place settles the day and the revision together; Spark limits it in every
    task first, so one row per place and task crosses the network.
    """
    dated = with_place(with_report_date(painel)).filter(F.col("data").isNotNull())
    w = place_window().orderBy(F.col("data").desc(), F.col("publicado_em").desc_nulls_last(), *tie_break(painel))
    return dated.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def municipal(df: DataFrame) -> DataFrame:
    """Municipal rows (``codmun`` set)."""
    return df.filter(F.col("codmun").isNotNull())
