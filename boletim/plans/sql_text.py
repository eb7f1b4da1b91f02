"""SQL text shared by the plain-SQL statements that state, in plain SQL over
the staged tables, what several queries return.  Tests run these statements
in an independent SQL engine (DuckDB) and compare them with the Spark jobs.
"""

from __future__ import annotations


def report_date_sql(col: str = "data") -> str:
    """Calendar day of a raw report-date text, NULL when it is not an ISO day."""
    return (f"CASE WHEN regexp_full_match(trim({col}), "
            r"'\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') "
            f"AND substr(trim({col}), 1, 4) <> '0000' "
            f"THEN try_strptime(substr(trim({col}), 1, 10), '%Y-%m-%d')::DATE END")


def rate_sql(num: str, den: str, per: int, precision: int) -> str:
    """``num * per / den`` rounded half away from zero to one decimal, NULL when it does not fit."""
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN NULL ELSE "
            f"TRY_CAST(((CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END) * "
            f"((abs({num}::HUGEINT * {per * 10}) * 2 + abs({den}::HUGEINT)) // (2 * abs({den}::HUGEINT))))"
            f"::DECIMAL(38,0) * 0.1 AS DECIMAL({precision},1)) END")


def double_ratio_sql(num: str, den: str, per: int) -> str:
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN NULL "
            f"ELSE ({num}::DOUBLE * {float(per)}) / {den}::DOUBLE END")


GRAIN_SQL = ("CASE WHEN codmun IS NOT NULL THEN 'municipio' WHEN estado IS NOT NULL THEN 'estado' "
             "ELSE 'nacional' END")

TIE_BREAK_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "arquivo", "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos", "Recuperadosnovos",
    "emAcompanhamentoNovos", "populacaoTCU2019", "regiao", "estado", "municipio"])

# Common table expressions: ``dated`` (every row, date parsed, place columns)
# and ``cur`` (the current panel: one row per place and day).
CURRENT_PANEL_CTE = f"""
dated AS (
  SELECT * REPLACE ({report_date_sql()} AS data), {GRAIN_SQL} AS grain,
         CASE WHEN codmun IS NULL THEN estado END AS state_key
  FROM painel
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY grain, codmun, state_key, data
                                 ORDER BY publicado_em DESC NULLS LAST, {TIE_BREAK_SQL}) AS rn
    FROM dated WHERE data IS NOT NULL)
  WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rn2) FROM (
    SELECT *, row_number() OVER (PARTITION BY grain, codmun, state_key ORDER BY data DESC) AS rn2 FROM cur)
  WHERE rn2 = 1
)"""


def with_current(body: str) -> str:
    """A statement over the current panel CTEs; a body starting with ``,`` adds more CTEs."""
    return f"WITH {CURRENT_PANEL_CTE}\n{body}"


def _integer_ok_sql(field: str) -> str:
    kind = f"json_type(obj, '$.{field}')"
    text = f"(obj->>'{field}')"
    return (f"({kind} IS NULL OR {kind} = 'NULL' OR {kind} IN ('UBIGINT', 'BIGINT') "
            f"OR ({kind} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+') "
            f"AND try_cast({text} AS BIGINT) IS NOT NULL))")


_MESSAGE_INTEGERS = ["codmun", "populacaoTCU2019", "casosAcumulado", "casosNovos", "obitosAcumulado",
                     "obitosNovos"]

# ``msg`` (every message with its reason), ``upd`` (usable typed updates) and
# ``win`` (the winning update per municipality and day) over painel_mensagens.
MESSAGE_CTE = f"""
decoded AS (
  SELECT *, try(decode("value")) AS txt FROM painel_mensagens
),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS obj
  FROM decoded
),
msg AS (
  SELECT *, CASE
    WHEN txt IS NULL THEN 'bad_encoding'
    WHEN obj IS NULL THEN 'bad_json'
    WHEN (obj->>'codmun') IS NULL OR (obj->>'data') IS NULL THEN 'missing_field'
    WHEN NOT (regexp_full_match(obj->>'data', '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              AND substr(obj->>'data', 1, 4) <> '0000'
              AND try_strptime(obj->>'data', '%Y-%m-%d') IS NOT NULL
              AND {' AND '.join(_integer_ok_sql(f) for f in _MESSAGE_INTEGERS)}) THEN 'bad_value'
  END AS reason
  FROM parsed
),
upd AS (
  SELECT obj->>'regiao' AS regiao, obj->>'estado' AS estado, obj->>'municipio' AS municipio,
         {', '.join(f"(obj->>'{f}')::BIGINT AS {f}" for f in _MESSAGE_INTEGERS)},
         strptime(obj->>'data', '%Y-%m-%d')::DATE AS data, "timestamp", "partition", "offset"
  FROM msg WHERE reason IS NULL
),
win AS (
  SELECT * FROM upd
  QUALIFY row_number() OVER (PARTITION BY codmun, data
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)"""


def with_messages(body: str) -> str:
    """A statement over the message CTEs; a body starting with ``,`` adds more CTEs."""
    return f"WITH {MESSAGE_CTE}\n{body}"


_EXTRACT_HEADER = ("regiao;estado;municipio;coduf;codmun;codRegiaoSaude;nomeRegiaoSaude;data;semanaEpi;"
                   "populacaoTCU2019;casosAcumulado;casosNovos;obitosAcumulado;obitosNovos;Recuperadosnovos;"
                   "emAcompanhamentoNovos;interior_metropolitana")

# A ';' separates fields unless an odd number of double quotes follows it on the line.
_SPLIT_SQL = """CASE WHEN contains(line, '"') THEN
      list_transform(string_split(array_to_string(list_transform(string_split(line, '"'),
          lambda s, i: CASE WHEN (len(string_split(line, '"')) - i) % 2 = 1 THEN replace(s, ';', chr(1)) ELSE s END),
        '"'), ';'), lambda f: replace(f, chr(1), ';'))
    ELSE string_split(line, ';') END"""

_FIELD_SQL = """list_transform(raw_fields, lambda f: nullif(
      CASE WHEN starts_with(trim(f), '"') AND ends_with(trim(f), '"') AND length(trim(f)) >= 2
           THEN trim(replace(substr(trim(f), 2, length(trim(f)) - 2), '""', '"')) ELSE trim(f) END, ''))"""

# ``xlines`` (every data line with its fields and its file's header verdict).
EXTRACT_LINES_CTE = f"""
cleaned AS (
  SELECT arquivo, linha, texto,
         regexp_replace(regexp_replace(texto, '^\\x{{FEFF}}', ''), '\\r$', '') AS line
  FROM painel_linhas
),
heads AS (SELECT arquivo, line = '{_EXTRACT_HEADER}' AS header_ok FROM cleaned WHERE linha = 1),
split AS (
  SELECT c.*, coalesce(h.header_ok, false) AS header_ok, {_SPLIT_SQL} AS raw_fields
  FROM cleaned c LEFT JOIN heads h ON c.arquivo = h.arquivo
  WHERE c.linha > 1 AND c.line <> ''
),
xlines AS (SELECT *, {_FIELD_SQL} AS fields FROM split)"""


def integer_ok_sql(value: str, kind: str) -> str:
    return (f"({value} IS NULL OR (regexp_full_match({value}, '[+-]?[0-9]+') "
            f"AND try_cast({value} AS {kind}) IS NOT NULL))")


def with_extract_lines(body: str) -> str:
    """A statement over the raw-line CTEs; a body starting with ``,`` adds more CTEs."""
    return f"WITH {EXTRACT_LINES_CTE}\n{body}"
