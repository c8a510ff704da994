"""Small helpers for building observation rows and comparing results."""

from __future__ import annotations

import datetime as dt
import io
import math
import tarfile

from pyspark.sql import DataFrame, SparkSession

from canicule.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA


def observations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Made-up observation rows for tests from ``(DTG, LOCATION, TX_DRYB_10)`` tuples.

    The other fields are null.
    """
    full = []
    for ts, loc, tx in rows:
        values = dict.fromkeys(OBSERVATION_COLUMNS)
        values.update(DTG=ts, LOCATION=loc, TX_DRYB_10=tx)
        full.append(tuple(values[c] for c in OBSERVATION_COLUMNS))
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def daily_series(station: str, first: str, values: list) -> list[tuple]:
    """Readings for one station: each value at 00:00 of consecutive days, plus a cool
    reading at 23:50 of the same day; ``'-'`` skips the day, ``None`` is a null value."""
    day = dt.date.fromisoformat(first)
    rows = []
    for v in values:
        if v != "-":
            rows.append((dt.datetime.combine(day, dt.time(0, 0)), station, v))
            rows.append((dt.datetime.combine(day, dt.time(23, 50)), station, None if v is None else 10.0))
        day += dt.timedelta(days=1)
    return rows


def canon(value):
    """A comparable form of a cell: NaN as a marker, floats rounded."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    """Sorted, canonical rows of a DataFrame."""
    return sorted(
        (tuple(canon(v) for v in r) for r in df.collect()),
        key=lambda t: tuple((x is not None, str(x)) for x in t),
    )


def tgz(members: dict[str, bytes]) -> bytes:
    """A made-up delivery archive for the tests."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        d = tarfile.TarInfo("data")
        d.type = tarfile.DIRTYPE
        tar.addfile(d)
        for name, content in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(content)
            tar.addfile(info, io.BytesIO(content))
        link = tarfile.TarInfo("data/latest.txt")
        link.type = tarfile.SYMTYPE
        link.linkname = "a.txt"
        tar.addfile(link)
    return buf.getvalue()


def delivery_text(readings: list[tuple]) -> str:
    """A made-up text file of (station, time, maximum) readings, the other cells empty."""
    lines = ["# made up", "# DTG".ljust(22) + "".join(c.ljust(22) for c in OBSERVATION_COLUMNS[1:])]
    for station, time, value in readings:
        cells = dict.fromkeys(OBSERVATION_COLUMNS, "")
        cells.update(DTG=time, LOCATION=station, TX_DRYB_10="" if value is None else str(value))
        lines.append("".join(cells[c].ljust(22) for c in OBSERVATION_COLUMNS))
    return "\n".join(lines) + "\n"
