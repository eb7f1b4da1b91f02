"""Column names and types of the panel and its companion tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of a panel extract file, in header order.
EXTRACT_COLUMNS = [
    "regiao", "estado", "municipio", "coduf", "codmun", "codRegiaoSaude",
    "nomeRegiaoSaude", "data", "semanaEpi", "populacaoTCU2019", "casosAcumulado",
    "casosNovos", "obitosAcumulado", "obitosNovos", "Recuperadosnovos",
    "emAcompanhamentoNovos", "interior_metropolitana",
]

# Typed form of each extract column once parsed (data becomes a date).
EXTRACT_TYPES = {
    "regiao": T.StringType(), "estado": T.StringType(), "municipio": T.StringType(),
    "coduf": T.IntegerType(), "codmun": T.LongType(), "codRegiaoSaude": T.LongType(),
    "nomeRegiaoSaude": T.StringType(), "data": T.DateType(), "semanaEpi": T.IntegerType(),
    "populacaoTCU2019": T.LongType(), "casosAcumulado": T.LongType(),
    "casosNovos": T.LongType(), "obitosAcumulado": T.LongType(), "obitosNovos": T.LongType(),
    "Recuperadosnovos": T.LongType(), "emAcompanhamentoNovos": T.LongType(),
    "interior_metropolitana": T.IntegerType(),
}

INTEGER_COLUMNS = [c for c in EXTRACT_COLUMNS if isinstance(EXTRACT_TYPES[c], (T.IntegerType, T.LongType))]

# The staged panel adds the source file and the publication instant.
PANEL_COLUMNS = EXTRACT_COLUMNS + ["arquivo", "publicado_em"]

TEXT_COLUMNS = ["regiao", "estado", "municipio", "nomeRegiaoSaude", "data", "arquivo"]

COUNTERS = ["casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos"]

# The national series carries this region label.
NATIONAL_REGION = "Nacional"

# Prefix of the extract files that carry revisions of earlier reports.
CORRECTION_FILE_PREFIX = "painel_retificacao_"

# Kafka-shaped frame of the update topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
