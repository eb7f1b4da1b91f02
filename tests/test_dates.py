"""Report-date parsing agrees with a plain-Python reading on generated texts."""

import datetime as dt
import random
import re

from boletim.functions.dates import ISO_DAY_PATTERN, report_date


def python_day(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.match(ISO_DAY_PATTERN, t):
        return None
    try:
        return dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def generated_texts(n=3000, seed=5):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y, m, d = rng.choice([1, 2020, 2021, 9999, 0]), rng.randint(0, 13), rng.randint(0, 32)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        form = rng.randint(0, 7)
        if form == 0:
            out.append(base)
        elif form == 1:
            out.append(f"{base} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}")
        elif form == 2:
            out.append(f"{base}T{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}")
        elif form == 3:
            out.append(f"  {base} ")
        elif form == 4:
            out.append(f"{d:02d}/{m:02d}/{y:04d}")
        elif form == 5:
            out.append(base + rng.choice(["x", " ", "T", " 1", "Z"]))
        elif form == 6:
            out.append(rng.choice(["", "n/d", "0000-00-00", "2021-02-30", "2020-02-29", "2021-2-3"]))
        else:
            out.append(None)
    return out


def test_report_date_matches_python(spark):
    texts = generated_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", report_date("t").alias("d")).collect()}
    mismatches = [(t, got[i], python_day(t)) for i, t in enumerate(texts) if got[i] != python_day(t)]
    assert not mismatches, mismatches[:10]
