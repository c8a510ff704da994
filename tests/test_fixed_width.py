"""Fixed-width text: headers, layouts, cutting, typing and quarantine."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from canicule.schema import OBSERVATION_COLUMNS
from canicule.sources import fixed_width as FW
from canicule.sources.text import file_line_census, read_text_files, text_scan

# All lines below are made up for the tests, the malformed cells deliberately so.
WIDTH = 22


def header(width: int = WIDTH, trailing: bool = True) -> str:
    names = OBSERVATION_COLUMNS
    text = "# DTG".ljust(width) + "".join(n.ljust(width) for n in names[1:])
    return text if trailing else text.rstrip()


def data_line(values: list[str], width: int = WIDTH) -> str:
    return "".join(v.ljust(width) for v in values)


def values(ts="2023-07-04 06:00:00", loc="W0000001", tx="31.5", u10="80.0") -> list[str]:
    cells = [""] * 17
    cells[0], cells[1], cells[2] = ts, loc, "Station Één"
    cells[3], cells[4], cells[5] = "52.101", "5.177", "1.9"
    cells[6], cells[14], cells[15] = "1", tx, u10
    return cells


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(p, i + 1, line) for p, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "path string, line_number bigint, line string")


def test_layout_of_the_reference_example(spark):
    df = spark.createDataFrame([("# Col1   Col2   Col3   Col4",)], "h string")
    assert df.select(FW.layout_offsets(F.col("h"))).first()[0] == [0, 8, 15, 22]


def test_header_without_runs_gives_a_single_offset(spark):
    df = spark.createDataFrame([("#DTG LOCATION",)], "h string")
    assert df.select(FW.layout_offsets(F.col("h"))).first()[0] == [0]


def test_split_of_the_reference_example(spark):
    df = spark.createDataFrame([("John Doe  30", [0, 9, 15])], "line string, o array<int>")
    cells = FW.cut_cells(F.col("line"), F.col("o"))
    assert list(df.select(cells[0], cells[1]).first()) == ["John Doe", "30"]


def test_layout_of_22_character_columns(spark):
    lines = lines_df(spark, {"a.txt": ["# comment", header(), data_line(values())]})
    offsets = FW.file_layouts(lines).first().offsets
    assert offsets == [0] + [WIDTH * i - 1 for i in range(1, 18)]


def test_parse_typed_row_and_last_field_to_line_end(spark):
    lines = lines_df(
        spark,
        {
            "a.txt": ["# c", header(), data_line(values())],
            "b.txt": ["# c", header(trailing=False), data_line(values(u10="")) + "  99.5"],
        },
    )
    rows = {r.path: r for r in FW.accepted(FW.parse_lines(lines)).collect()}
    a = rows["a.txt"]
    assert a.DTG == dt.datetime(2023, 7, 4, 6) and a.LOCATION == "W0000001"
    assert a.NAME == "Station Één" and a.TX_DRYB_10 == 31.5 and a.U_10 == 80.0
    assert a.T_DRYB_10 is None and a.U_BOOL_10 == "1"
    assert rows["b.txt"].U_SEA_10 == 99.5


@pytest.mark.parametrize(
    "ts,ok,expected",
    [
        ("2003-7-1 0:10:00", True, dt.datetime(2003, 7, 1, 0, 10)),
        ("2003-02-30 00:00:00", False, None),
        ("2003-02-01 24:00:00", False, None),
        ("01-02-2003 10:00:00", False, None),
        ("", True, None),
    ],
)
def test_timestamp_cells(spark, ts, ok, expected):
    lines = lines_df(spark, {"a.txt": [header(), data_line(values(ts=ts))]})
    row = FW.parse_lines(lines).first()
    assert (row.status == "ok") == ok
    if ok:
        assert row.DTG == expected


@pytest.mark.parametrize(
    "tx,ok,expected",
    [("12.5", True, 12.5), ("nan", True, "nan"), ("-inf", True, -math.inf), ("1e1", True, 10.0),
     ("12,5", False, None), ("1_000", False, None), ("n/a", False, None), ("warm", False, None)],
)
def test_number_cells(spark, tx, ok, expected):
    lines = lines_df(spark, {"a.txt": [header(), data_line(values(tx=tx))]})
    row = FW.parse_lines(lines).first()
    assert (row.status == "ok") == ok
    if expected == "nan":
        assert math.isnan(row.TX_DRYB_10)
    elif ok:
        assert row.TX_DRYB_10 == expected
    else:
        assert "TX_DRYB_10=" in row.reason


def test_blank_tab_and_crlf_lines(spark):
    tabbed = data_line(values()).replace("   W0", "  \tW0")
    lines = lines_df(
        spark, {"a.txt": [header() + "\r", data_line(values()) + "\r", tabbed, "", "   "]}
    )
    rows = sorted(FW.accepted(FW.parse_lines(lines)).collect(), key=lambda r: r.line_number)
    assert [r.LOCATION for r in rows] == ["W0000001", "W0000001", "", ""]
    assert rows[2].DTG is None and rows[2].TX_DRYB_10 is None and rows[2].NAME == ""


def test_headerless_file_and_hidden_files(spark):
    lines = lines_df(
        spark,
        {
            "x/a.txt": [data_line(values())],
            "x/._a.txt": [header(), data_line(values())],
            "x/_inprogress_01.txt": [header(), data_line(values())],
        },
    )
    parsed = FW.parse_lines(lines).collect()
    assert [(r.path, r.status) for r in parsed] == [("x/a.txt", "no_header")]
    assert [r.path for r in text_scan(lines).collect()] == ["x/a.txt"]


def test_malformed_unused_column_only_fails_strict_read(spark):
    lines = lines_df(spark, {"a.txt": [header(), data_line(values(u10="Thirty")), data_line(values())]})
    assert FW.accepted(FW.parse_lines(lines)).count() == 1
    with pytest.raises(Exception, match="U_10=Thirty"):
        FW.strict_observations(lines).select("TX_DRYB_10").collect()


def test_malformed_cells_report(spark):
    lines = lines_df(spark, {"a.txt": [header(), data_line(values(tx="12,5", ts="2023-02-30 12:00:00"))]})
    got = {(r.field, r.cell) for r in FW.malformed_cells(lines).collect()}
    assert got == {("TX_DRYB_10", "12,5"), ("DTG", "2023-02-30 12:00:00")}


def test_line_census(spark):
    lines = lines_df(spark, {"a.txt": ["# c", header(), data_line(values()) + "\r", " \t", "x"]})
    r = file_line_census(lines).first()
    assert (r.total_lines, r.comment_lines, r.header_lines, r.blank_lines, r.data_lines, r.crlf_lines) == (
        5, 2, 1, 1, 2, 1
    )


def test_text_files_on_storage(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in/sub", exist_ok=True)
    with open(f"{scratch}/in/sub/a.txt", "w", newline="") as fh:
        fh.write("# c\n" + header() + "\r\n" + data_line(values()) + "\r\n")
    with open(f"{scratch}/in/sub/.hidden.txt", "w") as fh:
        fh.write("junk\n")
    lines = read_text_files(spark, f"{scratch}/in/sub")
    got = sorted((r.line_number, r.line.endswith("\r")) for r in lines.collect())
    assert got == [(1, False), (2, True), (3, True)]
    assert FW.accepted(FW.parse_lines(lines)).count() == 1


def test_layout_conflicts_group_files_by_layout(spark, monkeypatch):
    from canicule.plans import text_jobs as TJ

    lines = lines_df(
        spark,
        {
            "b.txt": [header(), data_line(values())],
            "a.txt": ["# c", header(), data_line(values())],
            "w.txt": [header(24), data_line(values(), 24)],
            "n.txt": [data_line(values())],
        },
    )
    monkeypatch.setattr(TJ, "read_obs_lines", lambda spark, data_dir: lines)
    got = {tuple(r.offsets): (r.file_count, list(r.paths)) for r in TJ.layout_conflicts(spark, "unused").collect()}
    assert got == {
        tuple([0] + [22 * i - 1 for i in range(1, 18)]): (2, ["a.txt", "b.txt"]),
        tuple([0] + [24 * i - 1 for i in range(1, 18)]): (1, ["w.txt"]),
    }
    rows = {r.path: r.status for r in FW.parse_lines(lines).collect()}
    assert rows == {"a.txt": "ok", "b.txt": "ok", "w.txt": "ok", "n.txt": "no_header"}


def test_any_schema_and_given_offsets(spark):
    from pyspark.sql import types as T

    fields = [("name", T.StringType()), ("surname", T.StringType()), ("age", T.DoubleType()), ("at", T.TimestampNTZType())]
    rows = [
        ("# name  surname  age  DateTime", 1),
        ("John    Doe      30   2003-07-01 00:10:00", 2),
        ("Jane    Roe      old  2003-07-01 00:10:00", 3),
    ]
    lines = spark.createDataFrame([("f", n, line) for line, n in rows], "path string, line_number long, line string")
    expected = ("John", "Doe", 30.0, dt.datetime(2003, 7, 1, 0, 10))
    for layout in ({"offsets": [0, 8, 17, 22]}, {"header": r"^#\s*name.*DateTime"}):
        parsed = {r.line_number: r for r in FW.parse_lines(lines, fields=fields, **layout).collect()}
        assert parsed[2].status == "ok" and parsed[3].status == "malformed"
        if "offsets" in layout:
            assert (parsed[2].name, parsed[2].surname, parsed[2].age, parsed[2]["at"]) == expected
    two = FW.cut_cells(F.lit("John Doe  30"), F.array(F.lit(0), F.lit(9), F.lit(15)), 2)
    assert list(spark.range(1).select(*two).first()) == ["John Doe", "30"]


def test_offsets_by_file_and_fields_of_the_caller(spark):
    from pyspark.sql import types as T

    fields = [("seen", T.TimestampNTZType()), ("who", T.StringType()), ("degrees", T.DoubleType())]

    def row(width, *cells):
        return "".join(c.ljust(width) for c in cells)

    # Made-up files: one with narrow columns, one with wide ones, one without a header.
    files = {
        "narrow": [row(20, "# SEEN", "WHO"), row(20, "2020-01-02 03:04:05", "ä", "1.5", "ignored")],
        "wide": [row(24, "# SEEN", "WHO"), row(24, "2020-01-02 03:04:05", "b", "x"), row(24, "", "c", "2")],
        "bare": [row(20, "2020-1-2 3:4:5", "d", ""), "", "# a comment"],
    }
    lines = spark.createDataFrame(
        [(path, i + 1, line) for path, text in files.items() for i, line in enumerate(text)],
        "path string, line_number bigint, line string",
    )

    def offsets(header):
        width = F.when(F.instr(header, "WHO") == 25, 24).otherwise(20)
        return F.array(*(width * i for i in range(4)))

    parsed = FW.parse_lines(lines, fields=fields, header="^# SEEN", offsets=offsets)
    time = dt.datetime(2020, 1, 2, 3, 4, 5)
    got = sorted(tuple(r) for r in FW.accepted(parsed, columns=["seen", "who", "degrees"]).collect())
    assert got == [
        ("bare", 1, time, "d", None),
        ("bare", 2, None, "", None),
        ("narrow", 2, time, "ä", 1.5),
        ("wide", 3, None, "c", 2.0),
    ]
    assert [(r.path, r.reason) for r in FW.quarantined(parsed).collect()] == [("wide", "degrees=x")]


def test_stored_files_by_offsets_match_a_direct_cut(spark, sf001):
    import pyarrow.parquet as pq

    from canicule.plans.text_jobs import fixed_width_by_offsets

    table = pq.read_table(f"{sf001}/obs_lines.parquet").to_pylist()
    heads = {r["path"]: r["line"] for r in sorted(table, key=lambda r: -r["line_number"]) if r["line"].startswith("# DTG")}
    got = {(r.path, r.line_number): r for r in fixed_width_by_offsets(spark, sf001).collect()}
    left_out = 0
    for r in table:
        if r["line"].startswith("#") or r["path"].rsplit("/", 1)[-1][0] in "._":
            continue
        width = 24 if heads.get(r["path"], "").find("LOCATION") == 24 else 22
        cells = [r["line"][i * width : (i + 1) * width].strip() for i in range(8)]
        row = got.pop((r["path"], r["line_number"]), None)
        if row is None:
            left_out += 1
            continue
        assert (row.station, row.station_name, row.flag) == (cells[1], cells[2], cells[6])
        for value, cell in zip((row.latitude, row.longitude, row.altitude, row.air_temperature), (*cells[3:6], cells[7])):
            assert value is None if cell == "" else cell == "nan" or value == float(cell)
    assert not got and left_out < 10
