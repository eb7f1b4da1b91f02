"""Outbreak alerts and message confirmations: the same result in any order of arrival, across restarts.

All messages and panel rows here are made up for the tests.
"""

import json
import random
from datetime import date, datetime, timedelta

import pytest

from boletim.schema import MESSAGE_SCHEMA
from boletim.sources.messages import read_message_stream
from boletim.streaming import alerts, confirmations

START = date(2021, 1, 1)
NOON = datetime(2021, 1, 1, 12)


def message(offset, codmun, day, new, stamp=0, people=100_000, partition=0):
    value = {"codmun": codmun, "data": str(START + timedelta(day)), "casosNovos": new, "populacaoTCU2019": people}
    return ("t", partition, offset, NOON + timedelta(days=stamp), 0, None, bytearray(json.dumps(value).encode()))


def arrive(spark, inbox, rows, schema=MESSAGE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(inbox))


def follow(spark, inbox, targets):
    """One start of the alert job, up to the end of what has arrived."""
    alerts.run_outbreak_alerts(read_message_stream(spark, str(inbox)), targets)
    found = alerts.read_outbreak_alerts(spark, targets).collect()
    return {(r.codmun, (r.first_day - START).days, (r.last_day - START).days, r.alarm_days, r.peak_new, r.open) for r in found}


def published(spark, targets):
    """The statuses published for each alert."""
    out = {}
    for row in spark.read.parquet(targets.outbox).select("value", "key").collect():
        value = json.loads(row.value)
        out.setdefault((value["codmun"], value["first_day"]), []).append(value["status"])
    return {key: sorted(status) for key, status in out.items()}


def test_alerts_open_close_and_are_corrected(spark, tmp_path):
    inbox, targets = tmp_path / "in", alerts.AlertTargets(str(tmp_path / "out"))
    arrive(spark, inbox, [message(0, 1, 0, 25), message(1, 1, 14, 40), message(2, 2, 0, 24), message(3, 3, 0, 90, people=0),
                          message(4, 3, 1, None), message(5, 4, 3, 60)])
    assert follow(spark, inbox, targets) == {(1, 0, 14, 2, 40, True), (4, 3, 3, 1, 60, True)}
    arrive(spark, inbox, [message(6, 2, 18, 5)])            # place 4 sends nothing more, yet its alert ends
    assert follow(spark, inbox, targets) == {(1, 0, 14, 2, 40, True), (4, 3, 3, 1, 60, False)}
    arrive(spark, inbox, [message(7, 1, 0, 3, stamp=1), message(8, 4, 3, 70, stamp=-1)])    # a revision, and one that came too late to count
    assert follow(spark, inbox, targets) == {(1, 14, 14, 1, 40, True), (4, 3, 3, 1, 60, False)}
    assert published(spark, targets) == {(1, "2021-01-01"): ["open", "withdrawn"], (1, "2021-01-15"): ["open"],
                                         (4, "2021-01-04"): ["closed", "open"]}


def alerts_by_hand(rows, gap=14):
    best, newest = {}, 0
    for row in rows:
        value = json.loads(row[6])
        day = (date.fromisoformat(value["data"]) - START).days
        newest = max(newest, day)
        best[value["codmun"], day] = max(best.get((value["codmun"], day), ()), (row[3], row[1], row[2], value["casosNovos"]))
    found = []
    for (place, day), (*_, new) in sorted(best.items()):
        if new < 25:
            continue
        if found and found[-1][0] == place and day - found[-1][2] <= gap:
            _, first, _, count, peak = found[-1]
            found[-1] = (place, first, day, count + 1, max(peak, new))
        else:
            found.append((place, day, day, 1, new))
    return {(*alert, newest <= alert[2] + gap) for alert in found}


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "COPY_EVERY", 2)
    draw = random.Random(5)
    rows = [message(i, draw.randrange(6), draw.randrange(150), draw.choice([0, 10, 24, 25, 30, 80]), draw.randrange(3), partition=i % 2)
            for i in range(400)]
    want = alerts_by_hand(rows)
    assert len(want) > 12
    inbox, targets = tmp_path / "in", alerts.AlertTargets(str(tmp_path / "out"))
    for part in range(5):
        arrive(spark, inbox, rows[part::5])
        got = follow(spark, inbox, targets)
    assert got == want


PANEL = "codmun long, data string, publicado_em timestamp"


@pytest.mark.parametrize("ahead", ["messages", "panel"])
def test_confirmations_whichever_stream_is_ahead(spark, tmp_path, ahead):
    sent = [message(0, 1, 0, 1, stamp=0), message(1, 1, 0, 1, stamp=2), message(2, 2, 0, 1, stamp=3), message(3, 9, 0, 1, stamp=4),
            message(4, 1, 5, 1, stamp=50), message(5, 7, 5, 1, stamp=90)]
    rows = [(1, "2021-01-01", NOON), (1, "2021-01-01 00:00:00", NOON + timedelta(days=2)), (1, "01/01/2021", NOON + timedelta(days=3)),
            (1, "2021-01-01", NOON + timedelta(days=9)), (1, "2021-01-01", NOON + timedelta(days=9)), (None, "2021-01-01", NOON + timedelta(days=9)),
            (2, "2021-01-01", NOON + timedelta(days=33)), (9, "2021-01-01", NOON + timedelta(days=34, seconds=1)),
            (1, "2021-01-06", NOON + timedelta(days=80)), (5, "2021-01-06", NOON + timedelta(days=95))]
    inboxes = {"messages": tmp_path / "messages", "panel": tmp_path / "panel"}
    waves = {"messages": [sent[:3], sent[3:], [message(6, 7, 5, 1, stamp=100)]],
             "panel": [rows[:4], rows[4:], [(5, "2021-01-07", NOON + timedelta(days=100))]]}
    schemas = {"messages": MESSAGE_SCHEMA, "panel": PANEL}
    behind = "panel" if ahead == "messages" else "messages"
    inboxes[behind].mkdir()
    targets = confirmations.ConfirmationTargets(str(tmp_path / "out"))
    for arrivals in [[(ahead, 0)], [(ahead, 1)], [(behind, 0)], [(behind, 1)], [(ahead, 2), (behind, 2)]]:
        for name, wave in arrivals:
            arrive(spark, inboxes[name], waves[name][wave], schemas[name])
        confirmations.run_confirmations(read_message_stream(spark, str(inboxes["messages"])),
                                        confirmations.read_panel_stream(spark, str(inboxes["panel"])), targets)
    got = {r.offset: r.confirmed_at and (r.confirmed_at - NOON).days for r in confirmations.read_confirmations(spark, targets).collect()}
    assert got == {0: 2, 1: 9, 2: 33, 3: None, 4: 80, 5: None, 6: None}
    reported = spark.read.parquet(targets.outcomes).filter("confirmed_at IS NULL").collect()
    assert [r.offset for r in reported] == [3]            # the last two may still be confirmed


def test_messages_are_parsed_once_to_be_followed_up(spark, tmp_path, monkeypatch):
    parsed, parse = [], confirmations.msgs.classify_messages
    monkeypatch.setattr(confirmations.msgs, "classify_messages", lambda rows: parsed.append(1) or parse(rows))
    targets = confirmations.ConfirmationTargets(str(tmp_path / "out"))
    arrive(spark, tmp_path / "messages", [message(0, 1, 0, 1, stamp=0), message(1, 2, 0, 1, stamp=0)])
    arrive(spark, tmp_path / "panel", [(1, "2021-01-01", NOON + timedelta(days=2))], PANEL)
    confirmations.run_confirmations(read_message_stream(spark, str(tmp_path / "messages")),
                                    confirmations.read_panel_stream(spark, str(tmp_path / "panel")), targets)
    assert len(parsed) == 1
    got = {r.offset: r.confirmed_at for r in confirmations.read_confirmations(spark, targets).collect()}
    assert got == {0: NOON + timedelta(days=2), 1: None}
