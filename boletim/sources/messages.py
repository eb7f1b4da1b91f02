"""Panel update messages from a Kafka-shaped frame.

Each message's ``value`` should be one UTF-8 JSON object describing one
place and day.  ``classify_messages`` decodes every message with built-in
expressions and gives the first reason it cannot be used:

``bad_encoding`` (not UTF-8), ``bad_json`` (not one JSON object),
``missing_field`` (codmun or data absent or null) and ``bad_value`` (data not
an ISO day, or codmun, population or a counter neither an integer nor a
string holding one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.functions.dates import iso_day
from boletim.schema import MESSAGE_SCHEMA

TEXT_FIELDS = ["regiao", "estado", "municipio"]
INTEGER_FIELDS = ["codmun", "populacaoTCU2019", "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos"]
UPDATE_FIELDS = ["regiao", "estado", "municipio", "codmun", "data", "populacaoTCU2019",
                 "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos"]

# Every field is read as text, so numbers keep their JSON spelling for checking.
_VALUE_SCHEMA = T.StructType([
    T.StructField("value", T.StructType([T.StructField(f, T.StringType()) for f in UPDATE_FIELDS])),
    T.StructField("end", T.IntegerType()), T.StructField("_corrupt", T.StringType())])
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
_INTEGER_TEXT = r"^-?[0-9]+$"


def read_message_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The message files under ``path`` as a stream (Kafka source's columns)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _integer_ok(v: Column) -> Column:
    return v.isNull() | (v.rlike(_INTEGER_TEXT) & v.try_cast("bigint").isNotNull())


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with parsed update fields (``u``) and ``reason`` (NULL when usable)."""
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    # The reader stops after the first object.  Inside an outer object and an outer array, whatever
    # follows it breaks at least one of the two.
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), _VALUE_SCHEMA, _STRICT)
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    # As a row of its own each message is parsed once; a filter on plain expressions would parse it for every field it checks.
    df = (messages.withColumn("_text", F.when(utf8, text)).withColumn("_parsed", F.explode(F.array(F.when(utf8, parsed))))
          .withColumn("_alone", F.when(utf8, F.size(alone))).withColumn("u", F.col("_parsed.value")))
    is_object = (F.col("_text").rlike(r"^[ \t\r\n]*\{") & F.col("u").isNotNull() & F.col("_parsed._corrupt").isNull()
                 & (F.col("_parsed.end") == 1) & (F.col("_alone") == 1))
    def u(f: str) -> Column:
        return F.col(f"u.{f}")
    day_ok = u("data").rlike(r"^\d{4}-\d{2}-\d{2}$") & iso_day(u("data")).isNotNull()
    numbers_ok = F.lit(True)
    for f in INTEGER_FIELDS:
        numbers_ok = numbers_ok & _integer_ok(u(f))
    reason = (F.when(~utf8, F.lit("bad_encoding"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_json"))
              .when(u("codmun").isNull() | u("data").isNull(), F.lit("missing_field"))
              .when(~(day_ok & numbers_ok), F.lit("bad_value")))
    return df.withColumn("reason", reason).drop("_parsed", "_alone")


def quarantine_view(classified: DataFrame) -> DataFrame:
    """Failing messages as stored, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "key", "value", "reason")


def valid_updates(classified: DataFrame) -> DataFrame:
    """Usable messages as typed updates with their position in the topic."""
    ok = classified.filter(F.col("reason").isNull())
    cols = [F.col(f"u.{f}").alias(f) for f in TEXT_FIELDS]
    cols += [F.col(f"u.{f}").cast("bigint").alias(f) for f in INTEGER_FIELDS]
    cols.append(F.to_date(F.col("u.data"), "yyyy-MM-dd").alias("data"))
    return ok.select(*cols, "timestamp", "topic", "partition", "offset")
