"""The update topic beside the published extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.revisions import municipal, with_report_date
from boletim.sources.messages import classify_messages, valid_updates


def message_panel_asof(panel: DataFrame, messages: DataFrame) -> DataFrame:
    """Each usable message beside the panel's report of its place and day as published when it was sent.

    The known report is the latest one published up to the message's timestamp; of several at one
    instant, that with most cumulative cases.  Both time lines are sorted together once per place and
    day, and every message looks back to the last publication before it.
    """
    published = (with_report_date(municipal(panel)).filter(F.col("data").isNotNull() & F.col("publicado_em").isNotNull())
                 .groupBy("codmun", "data", F.col("publicado_em").alias("at")).agg(F.max("casosAcumulado").alias("known")))
    sent = valid_updates(classify_messages(messages)).select(
        "codmun", "data", F.col("timestamp").alias("at"), F.struct("topic", "partition", "offset", "casosAcumulado").alias("message"))
    line = published.withColumn("report", F.struct("at", "known")).drop("known").unionByName(sent, allowMissingColumns=True)
    # A publication at the very instant of a message is known to it, so it comes first.
    before = Window.partitionBy("codmun", "data").orderBy("at", F.col("message").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("report", F.last("report", ignorenulls=True).over(before)).filter(F.col("message").isNotNull())
    casos = F.col("message.casosAcumulado")
    return found.select(
        "message.topic", "message.partition", "message.offset", "codmun", "data", F.col("at").alias("timestamp"),
        casos.alias("casos"), F.col("report.at").alias("known_at"), F.col("report.known").alias("known_casos"),
        F.try_subtract(casos, F.col("report.known")).alias("diff"))


# ---------------------------------------------------------------- the same result in plain SQL

def _asof_sql() -> str:
    from boletim.plans.sql_text import report_date_sql, with_messages
    updates = with_messages("").replace("AS data, \"timestamp\", \"partition\"", "AS data, \"timestamp\", topic, \"partition\"")
    return updates + f"""
, pub AS (SELECT codmun, {report_date_sql()} AS data, publicado_em, max(casosAcumulado) AS known
          FROM painel WHERE codmun IS NOT NULL GROUP BY ALL)
SELECT u.topic, u."partition", u."offset", u.codmun, u.data, u."timestamp", u.casosAcumulado AS casos,
       p.publicado_em AS known_at, p.known AS known_casos, u.casosAcumulado - p.known AS diff
FROM upd u ASOF LEFT JOIN pub p ON u.codmun = p.codmun AND u.data = p.data AND u."timestamp" >= p.publicado_em"""


MESSAGE_PANEL_ASOF_SQL = _asof_sql()
