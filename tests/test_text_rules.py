"""Text queries against a plain-Python reading of the same rules, on the stored lines."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from canicule.plans import text_jobs as T
from canicule.schema import OBSERVATION_FIELDS
from canicule.sources import text

HEADER = re.compile(r"#\s*DTG.*LOCATION")
TIMESTAMP = re.compile(r"\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}")
NUMBER = re.compile(r"[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|nan|inf|infinity)", re.I)


def visible(path: str) -> bool:
    return not path.rsplit("/", 1)[-1].startswith((".", "_"))


def offsets(header: str) -> list[int]:
    return [0] + [m.end() for m in re.finditer(r"\s{2,}", header.lstrip("#"))]


def cut(line: str, offs: list[int]) -> list[str]:
    ends = offs[1:] + [None] if len(offs) == 17 else offs[1:]
    return [(line[s:e] if e is not None else line[s:]).strip() for s, e in zip(offs, ends)]


def read_ts(cell: str):
    if not TIMESTAMP.fullmatch(cell):
        return None
    y, mo, d, h, mi, s = (int(x) for x in re.split(r"[-:\s]+", cell))
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def read_num(cell: str):
    return float(cell) if NUMBER.fullmatch(cell) else None



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """The stored tables at sf0.01 and the small set with nulls and repeats."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def files(tables):
    table = pq.read_table(f"{tables}/obs_lines.parquet").to_pylist()
    out = defaultdict(list)
    for r in table:
        out[r["path"]].append((r["line_number"], r["line"]))
    return {p: sorted(ls) for p, ls in out.items()}


@pytest.fixture(scope="module")
def expected(files):
    layouts, cells, typed, bad = {}, {}, {}, set()
    for path, lines in files.items():
        if not visible(path):
            continue
        head = next(((n, l) for n, l in lines if l.startswith("#") and HEADER.match(l)), None)
        if head is None:
            continue
        offs = offsets(head[1])
        layouts[path] = (head[0], offs)
        if len(offs) not in (17, 18):
            continue
        for n, line in lines:
            if line.startswith("#"):
                continue
            c = cut(line, offs)
            cells[(path, n)] = c
            row, ok = [], True
            for cell, (field, dtype) in zip(c, OBSERVATION_FIELDS):
                kind = dtype.simpleString()
                if kind == "string":
                    row.append(cell)
                    continue
                value = None if cell == "" else (read_ts(cell) if kind == "timestamp_ntz" else read_num(cell))
                if cell != "" and value is None:
                    ok = False
                    if field != "U_BOOL_10":
                        bad.add((path, n, field, cell))
                row.append(value)
            if ok:
                typed[(path, n)] = row
    return layouts, cells, typed, bad


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_header_layouts(spark, tables, expected):
    got = {r.path: (r.header_line, list(r.offsets)) for r in T.header_layouts(spark, tables).collect()}
    assert got == expected[0]


def test_fixed_width_split(spark, tables, expected):
    got = {(r.path, r.line_number): list(r.cells) for r in T.fixed_width_split(spark, tables).collect()}
    assert got == expected[1]


def test_typed_observations(spark, tables, expected):
    got = {
        (r.path, r.line_number): [r[c] for c, _ in OBSERVATION_FIELDS]
        for r in T.typed_observations(spark, tables).collect()
    }
    assert got.keys() == expected[2].keys()
    for key, row in expected[2].items():
        assert all(_same(a, b) for a, b in zip(got[key], row)), key


def test_malformed_cells(spark, tables, expected):
    got = {(r.path, r.line_number, r.field, r.cell) for r in T.malformed_cells(spark, tables).collect()}
    assert got == expected[3]


def test_text_scan_and_census(spark, tables, files):
    scan = {(r.path, r.line_number) for r in T.text_scan(spark, tables).collect()}
    assert scan == {
        (p, n) for p, ls in files.items() if visible(p) for n, l in ls if not l.startswith("#")
    }
    census = {r.path: r for r in T.file_line_census(spark, tables).collect()}
    for p, ls in files.items():
        c = census[p]
        comments = sum(1 for _, l in ls if l.startswith("#"))
        blank = sum(1 for _, l in ls if not l.startswith("#") and l.strip() == "")
        assert (c.total_lines, c.comment_lines, c.blank_lines, c.skipped) == (
            len(ls), comments, blank, not visible(p)
        )


def test_duplicate_files(spark, tables, files):
    groups = defaultdict(list)
    for p, ls in files.items():
        groups[tuple(ls)].append(p)
    want = {p: (min(ps), len(ps)) for ps in groups.values() if len(ps) > 1 for p in ps}
    got = {r.path: (r.first_path, r.copies) for r in T.duplicate_files(spark, tables).collect()}
    assert got == want


def test_duplicate_files_finds_copies_only(spark):
    # Made-up files: b and c copy a; the others differ in order, length or one letter.
    files = {"a": "xyz", "b": "xyz", "c": "xyz", "order": "xzy", "short": "xy", "letter": "xyw", "e": "q", "f": "q"}
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)]
    found = text.duplicate_files(spark.createDataFrame(rows, "path string, line_number long, line string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("e", "e", 2), ("f", "e", 2)
    ]
