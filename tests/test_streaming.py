"""Streaming and batch-by-batch jobs end equal to the batch result, across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from canicule.operators.daily import daily_max
from canicule.operators.heatwaves import detect_heatwaves, run_summaries_from_daily
from canicule.streaming import readings as ST
from canicule.streaming.store import apply_deliveries, current_report
from tests.helpers import observations, rows_of


def _readings():
    """Made-up readings: three stations over a summer, with repeats and a late fill-in."""
    rng = random.Random(5)
    rows = []
    for station in ("a", "b", "c"):
        for day in range(60):
            when = dt.datetime(2020, 6, 1) + dt.timedelta(days=day)
            for hour in (0, 12):
                rows.append((when + dt.timedelta(hours=hour), station, round(rng.uniform(18, 36), 1)))
    rows.append((None, "a", 31.0))
    rows.append(rows[10])
    return rows


@pytest.fixture(scope="module")
def batches(spark):
    rows = _readings()
    random.Random(9).shuffle(rows)
    size = len(rows) // 4 + 1
    return [observations(spark, rows[i : i + size]) for i in range(0, len(rows), size)]


@pytest.fixture(scope="module")
def whole(spark):
    return observations(spark, _readings())


def _land(batches, folder):
    for i, df in enumerate(batches):
        df.write.mode("overwrite").parquet(f"{folder}/part_{i}")


def test_deliveries_in_any_split_give_the_batch_report(spark, scratch, batches, whole):
    first = rows_of(apply_deliveries(batches, f"{scratch}/store"))
    assert first == rows_of(detect_heatwaves(whole))
    again = apply_deliveries(batches[-1:], f"{scratch}/store", first_batch_id=len(batches) - 1)
    assert rows_of(again) == first


def test_streams_match_batch_after_restart(spark, scratch, batches, whole):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    _land(batches[:2], landing)
    first = ST.start_heatwave_stream(
        ST.read_readings_stream(spark, f"{landing}/*", max_files_per_trigger=1), store, ckpt
    )
    ST.run_to_completion(first)
    _land(batches, landing)
    second = ST.start_heatwave_stream(
        ST.read_readings_stream(spark, f"{landing}/*", max_files_per_trigger=1), store, ckpt
    )
    ST.run_to_completion(second)
    assert rows_of(current_report(spark, store)) == rows_of(detect_heatwaves(whole))


def test_warm_runs_and_daily_maxima_streams(spark, scratch, batches, whole):
    landing = f"{scratch}/landing"
    _land(batches, landing)
    runs = ST.streaming_warm_runs(spark, f"{landing}/*", f"{scratch}/s1", f"{scratch}/c1")
    assert rows_of(runs) == rows_of(run_summaries_from_daily(daily_max(whole)))
    daily = ST.streaming_daily_max(spark, f"{landing}/*", f"{scratch}/s2", f"{scratch}/c2")
    assert rows_of(daily) == rows_of(daily_max(whole))


def test_stream_dedup_keeps_each_distinct_row_once(spark, scratch, batches, whole):
    landing = f"{scratch}/landing"
    _land(batches, landing)
    out = ST.streaming_dedup(spark, f"{landing}/*", f"{scratch}/table", f"{scratch}/c")
    again = ST.streaming_dedup(spark, f"{landing}/*", f"{scratch}/table", f"{scratch}/c")
    assert rows_of(again) == rows_of(out) == rows_of(whole.dropDuplicates())


def test_snapshots_keep_the_report_and_daily_series(spark, scratch, batches, whole):
    from canicule.streaming.store import current_daily

    store = f"{scratch}/snap"
    report = apply_deliveries(batches, store, snapshot_every=2)
    assert rows_of(report) == rows_of(detect_heatwaves(whole))
    assert rows_of(current_daily(spark, store)) == rows_of(daily_max(whole))
    last = len(batches) - 1
    again = apply_deliveries(batches[-1:], store, first_batch_id=last, snapshot_every=2)
    assert rows_of(again) == rows_of(detect_heatwaves(whole))


def test_text_ingest_stream_loads_each_file_once_across_restarts(spark, scratch):
    import os

    from canicule.sources import fixed_width as FW
    from canicule.sources.text import read_text_files
    from canicule.streaming.ingest import ingest_text_stream

    # Made-up fixed-width deliveries for the test.
    from canicule.schema import OBSERVATION_COLUMNS

    header = "# DTG".ljust(22) + "".join(n.ljust(22) for n in OBSERVATION_COLUMNS[1:])
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "2021"))

    def line(ts, tx):
        cells = [""] * 17
        cells[0], cells[1], cells[14] = ts, "W1", f"{tx:.1f}"
        return "".join(c.ljust(22) for c in cells)

    def land(name, day, temps):
        body = [line(f"{day} {h:02d}:00:00", t) for h, t in temps]
        with open(os.path.join(landing, "2021", name), "w") as fh:
            fh.write("# made up\n" + header + "\n" + "\n".join(body) + "\n")

    land("a.txt", "2021-07-01", [(0, 20.0), (12, 30.5)])
    land("b.txt", "2021-07-02", [(0, 21.0), (12, 31.5)])
    with open(os.path.join(landing, "2021", "_inprogress.txt"), "w") as fh:
        fh.write("not yet\n")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = ingest_text_stream(spark, landing, out, ckpt).count()
    land("c.txt", "2021-07-03", [(0, 22.0)])
    loaded = ingest_text_stream(spark, landing, out, ckpt)
    again = ingest_text_stream(spark, landing, out, ckpt)
    batch = FW.parse_lines(read_text_files(spark, os.path.join(landing, "2021")))
    assert first == 4
    assert rows_of(loaded) == rows_of(again)
    assert loaded.count() == FW.accepted(batch).count() == 5


def test_streaming_jobs_read_a_folder_of_part_files(spark, sf001, scratch):
    from canicule.plans import heatwave_jobs, streaming_jobs

    spark.read.parquet(f"{sf001}/observations.parquet").repartition(3).write.parquet(f"{scratch}/observations.parquet")
    expected = heatwave_jobs.daily_max(spark, sf001).count()
    assert expected > 0
    for folder in (sf001, scratch):
        assert streaming_jobs.streaming_daily_max(spark, folder).count() == expected
    distinct = spark.read.parquet(f"{sf001}/observations.parquet").distinct().count()
    assert streaming_jobs.streaming_dedup_readings(spark, scratch).count() == distinct


def test_reads_stay_level_over_many_batches(spark, scratch):
    from canicule.streaming.store import apply_batch, current_daily, parts_in_force

    store, opened = f"{scratch}/long", []
    rows = [(dt.datetime(2020, 7, 1) + dt.timedelta(days=day), "a", 31.0) for day in range(9)]
    for batch_id, row in enumerate(rows):
        for _ in range(1 + (batch_id in (3, 4))):  # two batches come again
            apply_batch(observations(spark, [row]), batch_id, store, snapshot_every=3)
        opened.append(len(parts_in_force(spark, store)))
        assert current_daily(spark, store).count() == batch_id + 1
    assert opened == [1, 2, 3, 1, 2, 3, 1, 2, 3]
    apply_batch(observations(spark, rows[:1]), 0, store, snapshot_every=3)
    assert rows_of(current_report(spark, store)) == rows_of(detect_heatwaves(observations(spark, rows)))


def test_archive_stream_loads_each_archive_once_across_restarts(spark, scratch):
    from canicule.streaming.ingest import ingest_archive_stream, read_archive_stream
    from canicule.schema import OBSERVATION_COLUMNS
    from tests.helpers import delivery_text, tgz

    def land(name, *readings):
        with open(f"{scratch}/landing/{name}.tgz", "wb") as file:
            file.write(tgz({f"data/{name}.txt": delivery_text(readings).encode()}))

    def load():
        return ingest_archive_stream(read_archive_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt")

    import os

    os.makedirs(f"{scratch}/landing")
    land("a", ("W1", "2021-07-01 00:00:00", 20.0), ("W1", "2021-07-01 12:00:00", "warm"))
    first = load().count()
    land("b", ("W2", "2021-07-01 00:00:00", 21.0))
    assert first == 1 and load().count() == 2
    assert load().columns == OBSERVATION_COLUMNS
    assert sorted(r.LOCATION for r in load().collect()) == ["W1", "W2"]
    bad = spark.read.parquet(f"{scratch}/out/lines").where("not accepted").collect()
    assert [(r.member, r.reason) for r in bad] == [("data/a.txt", "TX_DRYB_10=warm")]


def test_a_batch_of_texts_is_read_twice(spark, scratch):
    from canicule.streaming.ingest import _ingest_text_batch
    from tests.helpers import delivery_text

    # Made-up texts in splits of three lines; b.txt has its header late and c.txt has none.
    note, header, *data = delivery_text([("W1", f"2022-07-0{day} 12:00:00", 20.0 + day) for day in range(1, 5)]).splitlines()
    splits = [
        ("a.txt", 0, [note, header, data[0]]),
        ("a.txt", 900, [data[1], "# DTG  LOCATION", data[2].replace("23.0", "warm")]),
        ("b.txt", 0, data[:3]),
        ("b.txt", 900, [header, "", data[3]]),
        ("c.txt", 0, data[:3]),
    ]
    rows = [(path, block, line) for path, block, lines in splits for line in lines]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    scanned = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, len(splits)).map(counted), "path string, _block bigint, line string"
    )
    _ingest_text_batch(scanned, 0, scratch)
    assert read.value == 2 * len(rows)
    found = spark.read.parquet(f"{scratch}/lines").selectExpr("path", "line_number", "status", "if(status = 'ok', TX_DRYB_10, null)")
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == [
        ("a.txt", 3, "ok", 21.0), ("a.txt", 4, "ok", 22.0), ("a.txt", 6, "malformed", None),
        ("b.txt", 1, "ok", 21.0), ("b.txt", 2, "ok", 22.0), ("b.txt", 3, "ok", 23.0),
        ("b.txt", 5, "ok", None), ("b.txt", 6, "ok", 24.0),
        ("c.txt", 1, "no_header", None), ("c.txt", 2, "no_header", None), ("c.txt", 3, "no_header", None),
    ]
