"""Quality and reconciliation queries on small made-up tables with answers worked out by hand."""

import datetime as dt

from boletim.plans import aggregates
from boletim.schema import EXTRACT_TYPES, PANEL_COLUMNS
from boletim.sinks import messages


def panel(spark, rows):
    """Panel rows given as dictionaries; columns not named are null."""
    types = {c: t.simpleString() for c, t in EXTRACT_TYPES.items()} | {
        "data": "string", "arquivo": "string", "publicado_em": "timestamp"}
    base = {"arquivo": "a", "publicado_em": dt.datetime(2021, 2, 1), "data": "2021-01-01"}
    return spark.createDataFrame([tuple((base | r).get(c) for c in PANEL_COLUMNS) for r in rows],
                                 ", ".join(f"{c} {types[c]}" for c in PANEL_COLUMNS))


def test_state_rows_against_their_municipalities(spark):
    later = {"publicado_em": dt.datetime(2021, 3, 1)}
    rows = [{"estado": "AA", "casosNovos": 10, "obitosNovos": 1},
            {"estado": "AA", "codmun": 1, "casosNovos": 4, "obitosNovos": None},
            {"estado": "AA", "codmun": 2, "casosNovos": 9, "obitosNovos": 1},
            {"estado": "AA", "codmun": 2, "casosNovos": 5, "obitosNovos": 1} | later,  # revises the row before
            {"estado": "BB", "casosNovos": 3, "obitosNovos": None},
            {"estado": "CC", "codmun": 3, "casosNovos": 1, "obitosNovos": 1}]
    got = {r.estado: tuple(r)[2:] for r in aggregates.state_reconciliation(panel(spark, rows)).collect()}
    assert got == {"AA": (10, 9, 1, 1, 1, 0), "BB": (3, None, None, None, None, None)}


def test_national_row_against_the_states(spark):
    rows = [{"regiao": " Nacional", "casosAcumulado": 100}, {"estado": "AA", "casosAcumulado": 60},
            {"estado": "BB", "casosAcumulado": 30}, {"estado": "BB", "codmun": 1, "casosAcumulado": 7},
            {"estado": "AA", "casosAcumulado": 5, "data": "2021-01-02"},
            {"regiao": "Nacional", "casosAcumulado": 9, "data": "2021-01-03"}]
    got = {str(r.data): tuple(r)[1:] for r in aggregates.national_reconciliation(panel(spark, rows)).collect()}
    assert got == {"2021-01-01": (100, 90, 2, 10), "2021-01-03": (9, None, 0, None)}


def test_messages_handed_to_kafka(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(messages, "publish_messages", lambda frame, sink: sent.append((frame.collect(), sink)))
    messages.publish_kafka(spark.createDataFrame([(7, None)], "Obitos int, Nada int"), "topic-a", "broker:9092")
    (rows, sink), = sent
    assert [tuple(r) for r in rows] == [("topic-a", None, '{"Obitos":7}')]
    assert sink.format == "kafka" and sink.options == {"kafka.bootstrap.servers": "broker:9092"}
