"""Streaming jobs: results equal a batch computation, however the input is split and restarted."""

import json
import shutil

import pandas as pd
import pytest

from boletim.sources import messages as msgs
from boletim.sources.messages import read_message_stream
from boletim.storage import fresh_database
from boletim.streaming import ingest, views
from tests.conftest import data_root


def python_updates(pdf: pd.DataFrame) -> pd.DataFrame:
    """Usable messages decoded with Python's strict UTF-8 and JSON readers (brute force)."""
    out = []
    for r in pdf.itertuples():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict) or obj.get("codmun") is None or obj.get("data") is None:
            continue

        def integer(v):
            if v is None:
                return None
            if isinstance(v, bool):
                raise ValueError
            if isinstance(v, int):
                return v
            if isinstance(v, str) and v.lstrip("-").isdigit() and v.count("-") <= 1 and not v.endswith("-"):
                return int(v)
            raise ValueError
        try:
            nums = {k: integer(obj.get(k)) for k in msgs.INTEGER_FIELDS}
            day = pd.to_datetime(obj["data"], format="%Y-%m-%d").date()
            if len(obj["data"]) != 10:
                raise ValueError
        except (ValueError, TypeError):
            continue
        out.append({**nums, "data": day, "estado": obj.get("estado"), "timestamp": r.timestamp,
                    "partition": r.partition, "offset": r.offset})
    return pd.DataFrame(out)


def winners(updates: pd.DataFrame) -> pd.DataFrame:
    ordered = updates.sort_values(["timestamp", "partition", "offset"], ascending=False)
    return ordered.drop_duplicates(["codmun", "data"])


@pytest.fixture(scope="module")
def split_topic(spark, tmp_path_factory):
    """The staged topic split into one file per topic partition, in two arrival waves."""
    src = f"{data_root()}/odd/painel_mensagens.parquet"
    pdf = spark.read.parquet(src).toPandas()
    folder = tmp_path_factory.mktemp("topic")
    parts = sorted(pdf["partition"].unique())
    for p in parts:
        spark.read.parquet(src).filter(f"partition = {p}").coalesce(1).write.parquet(str(folder / f"p{p}"))
    return folder, parts, pdf


def staged_files(folder, parts, wave_dir):
    for p in parts:
        for f in (folder / f"p{p}").glob("*.parquet"):
            shutil.copy(f, wave_dir / f"part-{p}.parquet")


def test_ingest_survives_restart_and_matches_batch(spark, split_topic, tmp_path):
    folder, parts, pdf = split_topic
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    targets = ingest.StreamTargets(fresh_database("stream_test"), str(tmp_path / "out"))
    first, rest = parts[:2], parts[2:]
    staged_files(folder, first, inbox)
    ingest.run_ingest(read_message_stream(spark, str(inbox), files_per_batch=1), targets)
    staged_files(folder, rest, inbox)    # new files arrive; the restarted query resumes
    ingest.run_ingest(read_message_stream(spark, str(inbox), files_per_batch=1), targets)
    ingest.run_ingest(read_message_stream(spark, str(inbox), files_per_batch=1), targets)   # nothing new
    got = ingest.read_ingested(spark, targets).toPandas()
    want = winners(python_updates(pdf))
    assert len(got) == len(want)
    merged = got.merge(want, on=["codmun", "data"], suffixes=("", "_w"))
    assert len(merged) == len(want)
    assert (merged["offset"] == merged["offset_w"]).all()
    assert (merged["partition"] == merged["partition_w"]).all()
    quarantined = ingest.read_quarantine(spark, targets).count()
    assert quarantined == len(pdf) - len(python_updates(pdf))


def test_latest_per_place_matches_batch(spark, split_topic, tmp_path):
    folder, parts, pdf = split_topic
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    staged_files(folder, parts, inbox)
    table = f"{fresh_database('latest_test')}.ultimo"
    views.run_latest_per_place(read_message_stream(spark, str(inbox), files_per_batch=1), table,
                               str(tmp_path / "t"), str(tmp_path / "ck"))
    got = views.read_latest_per_place(spark, table).toPandas().set_index("codmun")
    w = winners(python_updates(pdf)).sort_values("data", ascending=False).drop_duplicates("codmun")
    w = w.set_index("codmun")
    assert sorted(got.index) == sorted(w.index)
    assert (got.loc[w.index, "data"].to_numpy() == w["data"].to_numpy()).all()
    assert (got.loc[w.index, "casosAcumulado"].fillna(-1).to_numpy() == w["casosAcumulado"].fillna(-1).to_numpy()).all()


def test_state_windows_match_batch(spark, split_topic, tmp_path):
    folder, parts, pdf = split_topic
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    staged_files(folder, parts, inbox)
    targets = views.WindowTargets(fresh_database("windows_test"), str(tmp_path / "w"))
    views.run_state_daily_windows(read_message_stream(spark, str(inbox), files_per_batch=2), targets,
                                  str(tmp_path / "ck"))
    got = views.read_state_daily_windows(spark, targets).toPandas()
    upd = python_updates(pdf)
    start = pd.to_datetime(upd["data"]).dt.tz_localize("UTC")
    ts = pd.to_datetime(upd["timestamp"])
    ts = ts.dt.tz_localize("UTC") if ts.dt.tz is None else ts.dt.tz_convert("UTC")
    upd = upd[ts <= start + pd.Timedelta(days=15)]
    w = winners(upd)
    want = w.groupby(["estado", "data"], dropna=False).agg(
        casos_novos=("casosNovos", "sum"), places=("codmun", "size")).reset_index()
    assert len(got) == len(want)
    assert got["places"].sum() == want["places"].sum()
    assert got["casos_novos"].sum() == want["casos_novos"].sum()
    final = spark.read.parquet(targets.final).toPandas()
    assert not final.duplicated(["estado", "data"]).any()
    horizon = ts.max()
    days = pd.to_datetime(final["data"]).dt.tz_localize("UTC")
    assert (days + pd.Timedelta(days=15) < horizon).all()
    assert len(final) > 0


def test_death_indicators_match_batch(spark, split_topic, tmp_path):
    folder, parts, pdf = split_topic
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    staged_files(folder, parts, inbox)
    targets = views.DeathTargets(ingest.StreamTargets(fresh_database("deaths_test"), str(tmp_path / "d")))
    views.run_death_indicators(read_message_stream(spark, str(inbox), files_per_batch=1), targets)
    got = {r.topic: r.value for r in views.read_death_indicators(spark, targets).collect()}
    w = winners(python_updates(pdf))
    assert got["topic-obtidos_acumulados"] == json.dumps({"Obitos_Acumulados": int(w["obitosAcumulado"].max())},
                                                         separators=(",", ":"))
    assert got["topic-obitos_novos"] == json.dumps({"Obitos_Novos": int(w["obitosNovos"].max())},
                                                   separators=(",", ":"))
    published = spark.read.parquet(f"{targets.outbox}").count()
    assert published >= 4


def test_latest_per_place_state_survives_a_restart(spark, split_topic, tmp_path):
    folder, parts, pdf = split_topic
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table = f"{fresh_database('latest_restart')}.ultimo"
    args = (table, str(tmp_path / "t"), str(tmp_path / "ck"))
    staged_files(folder, parts[:1], inbox)
    views.run_latest_per_place(read_message_stream(spark, str(inbox), files_per_batch=1), *args)
    staged_files(folder, parts[1:], inbox)   # the restarted query continues from its checkpointed state
    views.run_latest_per_place(read_message_stream(spark, str(inbox), files_per_batch=1), *args)
    got = views.read_latest_per_place(spark, table).toPandas().set_index("codmun")
    w = winners(python_updates(pdf)).sort_values("data", ascending=False).drop_duplicates("codmun")
    w = w.set_index("codmun")
    assert sorted(got.index) == sorted(w.index)
    assert (got.loc[w.index, "data"].to_numpy() == w["data"].to_numpy()).all()
    assert (got.loc[w.index, "timestamp"].to_numpy() == w["timestamp"].to_numpy()).all()
