"""Loading jobs: quarantine split, rerun without duplicates, upsert into observations."""

from __future__ import annotations

import math

from collections import Counter

import pyarrow.parquet as pq
from canicule.plans import text_jobs as T
from canicule.schema import OBSERVATION_COLUMNS
from canicule.sources import fixed_width as FW
from canicule.sources.tables import read_obs_lines


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_every_data_line_is_loaded_or_quarantined_once(spark, sf001, scratch):
    first = T.ingest_text_files(spark, sf001, scratch).count()
    table = T.ingest_text_files(spark, sf001, scratch)
    quarantine = spark.read.parquet(f"{scratch}/lines").where("not accepted")
    lines = read_obs_lines(spark, sf001)
    visible = lines.where(FW.is_visible(lines["path"]))
    data = visible.where(~lines["line"].startswith("#")).count()
    assert table.count() == first
    assert table.count() + quarantine.count() == data
    assert set(quarantine.columns) >= {"path", "line_number", "line", "reason"}
    assert quarantine.where("reason IS NULL").count() == 0


def test_upsert_matches_a_plain_merge(spark, sf001, scratch):
    merged = T.upsert_text_into_observations(spark, sf001, scratch)
    target = pq.read_table(f"{sf001}/observations.parquet").to_pylist()
    source = [r.asDict() for r in T.typed_observations(spark, sf001).collect()]
    winners = {}
    for r in sorted(source, key=lambda r: (r["path"], r["line_number"])):
        if r["LOCATION"] is not None and r["DTG"] is not None:
            winners[(r["LOCATION"], r["DTG"])] = r
    kept = [r for r in target if (r["LOCATION"], r["DTG"]) not in winners]
    expected = Counter(_key(tuple(r[c] for c in OBSERVATION_COLUMNS)) for r in kept + list(winners.values()))
    got = Counter(_key(tuple(r)) for r in merged.collect())
    assert got == expected
    again = T.upsert_text_into_observations(spark, sf001, scratch)
    assert Counter(_key(tuple(r)) for r in again.collect()) == got


def test_resent_text_files_change_nothing(spark, scratch):
    import datetime as dt
    import os

    from canicule.schema import OBSERVATION_COLUMNS

    # Made-up text deliveries: one file, then the same file sent again under a second name.
    header = "# DTG".ljust(22) + "".join(n.ljust(22) for n in OBSERVATION_COLUMNS[1:])

    def line(day, tx):
        cells = [""] * 17
        cells[0] = (dt.date(2022, 7, 1) + dt.timedelta(days=day)).isoformat() + " 12:00:00"
        cells[1], cells[14] = "W9", tx
        return "".join(c.ljust(22) for c in cells)

    body = ["# made up", header] + [line(d, t) for d, t in enumerate(["31.0", "32.0", "33.0", "26.0", "27.0"])]

    def tables(name, paths):
        folder = os.path.join(scratch, name)
        rows = [(p, i + 1, text) for p in paths for i, text in enumerate(body)]
        spark.createDataFrame(rows, "path string, line_number bigint, line string").write.parquet(
            os.path.join(folder, "obs_lines.parquet")
        )
        return folder

    once = tables("once", ["obs/W9_1.txt"])
    twice = tables("twice", ["obs/W9_1.txt", "obs/W9_1_resent.txt", "obs/._W9_1.txt"])
    a = T.text_files_to_report(spark, once, os.path.join(scratch, "out1")).collect()
    b = T.text_files_to_report(spark, twice, os.path.join(scratch, "out2")).collect()
    assert a == b and len(a) == 1 and a[0].duration_in_days == 5
