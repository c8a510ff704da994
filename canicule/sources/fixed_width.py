"""Fixed-width observation text: headers, layouts, cutting and typing.

A text file holds a few ``#`` comment lines, a header line ``# DTG  LOCATION …``
and one data line per reading with the seventeen values left-aligned in
columns.  Column positions are not fixed: each file's header gives them.

Input is a DataFrame of lines with the file key columns (``path`` for text
files, ``archive`` and ``member`` for archive members), ``line_number`` and
``line``.  The work is all built-in expressions:

* header: first line (by ``line_number``) matching ``^#\\s*DTG.*LOCATION``;
* layout: strip leading ``#`` from the header, then offsets are 0 and the end
  of every run of two or more white-space characters (``regexp_extract_all``
  plus a running sum with ``aggregate``);
* cutting: ``substr`` between adjacent offsets, the last field to the end of
  the line when the layout has only seventeen offsets;
* typing: :mod:`canicule.functions.cells`.

Layouts are one row per file.  They are stored with ``checkpoint()`` and
counted, then attached to the lines with an equi-join on the file key that is
broadcast below a bound on the number of files (see :func:`attach_layouts`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from canicule.functions.cells import cast_cell, is_malformed, is_readable, strip_ws
from canicule.schema import OBSERVATION_COLUMNS, OBSERVATION_FIELDS
from canicule.sources.storage import stored

# A header line: '#', optional white space, 'DTG', later 'LOCATION'; case matters.
HEADER_PATTERN = r"(?sU)^#\s*DTG.*LOCATION"

# Column offsets for all files, or how to get a file's from its header line.
Offsets = Sequence[int] | Callable[[Column], Column]

# One field per header label: a layout has one offset per field plus the end
# of the last column (18), or only the starts (17, the last field then runs to
# the end of the line).
N_FIELDS = len(OBSERVATION_FIELDS)


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def is_visible(path: Column) -> Column:
    """False for hidden and temporary files (base name starts with ``.`` or ``_``)."""
    name = base_name(path)
    return ~(name.startswith(".") | name.startswith("_"))


def is_comment(line: Column) -> Column:
    """A comment line has ``#`` as its very first character."""
    return line.startswith("#")


def is_header(line: Column, pattern: str = HEADER_PATTERN) -> Column:
    """A header line: ``#``, optional white space, ``DTG`` and later ``LOCATION``, unless
    ``pattern`` says otherwise."""
    return line.rlike(pattern)


def layout_offsets(header: Column) -> Column:
    """Column start offsets inferred from a header line, as ``array<int>``.

    Leading ``#`` characters are removed; the offsets are 0 and the position
    just after every run of two or more white-space characters.
    """
    text = F.regexp_replace(header, r"^#+", "")
    pieces = F.regexp_extract_all(text, F.lit(r"(?sU)(.*?\s{2,})"), 1)
    return F.aggregate(
        pieces,
        F.array(F.lit(0)),
        lambda acc, piece: F.concat(acc, F.array(F.element_at(acc, -1) + F.length(piece))),
    )


def file_headers(
    lines: DataFrame, keys: Sequence[str] = ("path",), pattern: str = HEADER_PATTERN
) -> DataFrame:
    """Each file's header: ``keys``, ``header_line`` (its number) and ``header``."""
    return (
        lines.where(is_header(F.col("line"), pattern))
        .groupBy(*keys)
        .agg(
            F.min("line_number").alias("header_line"),
            F.min_by("line", "line_number").alias("header"),
        )
    )


def file_layouts(
    lines: DataFrame, keys: Sequence[str] = ("path",), pattern: str = HEADER_PATTERN
) -> DataFrame:
    """Each file's layout: ``keys``, ``header_line`` and ``offsets`` (ascending)."""
    return file_headers(lines, keys, pattern).select(
        *keys, "header_line", layout_offsets(F.col("header")).alias("offsets")
    )


def layout_is_usable(offsets: Column, fields: int = N_FIELDS) -> Column:
    """A readable layout has one offset per field, and maybe one for the end of the last."""
    n = F.size(offsets)
    return (n == fields) | (n == fields + 1)


def cut_cells(line: Column, offsets: Column, fields: int = N_FIELDS) -> list[Column]:
    """The stripped text cells of a data line, one per field and in their order.

    Field ``j`` is the text from offset ``j`` to offset ``j+1`` (the end of the
    line if there is no such offset).  Positions past a short line give ``''``.
    Lengths and positions count Unicode code points.
    """
    cells = []
    for j in range(fields):
        start = F.try_element_at(offsets, F.lit(j + 1))
        end = F.try_element_at(offsets, F.lit(j + 2))
        length = F.coalesce(end - start, F.length(line) + F.lit(1))
        cells.append(F.coalesce(strip_ws(line.substr(start + 1, length)), F.lit("")))
    return cells


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores.

    A small stored table can arrive as one split; parsing it in one task would
    leave the other cores idle.  Rows are dealt round-robin (no key, so a large
    file cannot skew a task); inputs that already fill the cluster are left
    as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def attach_layouts(
    data: DataFrame, layouts: DataFrame, keys: Sequence[str], broadcast_limit: int = 200_000
) -> DataFrame:
    """Join each data line with its file's layout (left join: files without header keep nulls).

    The layout table (one small row per file) is checkpointed to the shared
    checkpoint folder, which fixes its content and size, and counted.  Up to
    ``broadcast_limit`` files it is broadcast, so the lines are never shuffled
    and even one huge file spreads over all tasks; beyond that the join is a
    shuffle join on the file key, where adaptive execution splits skewed files.
    """
    layouts = stored(layouts)
    if layouts.count() <= broadcast_limit:
        layouts = F.broadcast(layouts)
    return data.join(layouts, list(keys), "left")


def data_lines_with_layout(
    lines: DataFrame,
    keys: Sequence[str] = ("path",),
    *,
    skip_hidden: bool = True,
    header: str = HEADER_PATTERN,
    offsets: Offsets | None = None,
) -> DataFrame:
    """Non-comment lines with the column ``offsets`` of their file.

    Offsets that the lines bring along are kept.  Otherwise they come from each file's
    header; a given list holds for every line, and no header is looked for; a given function
    turns a file's header line, null if it has none, into its offsets.

    Files without a header keep their lines, with null ``offsets`` unless the function says
    otherwise, so that callers can quarantine them rather than lose them silently.
    """
    if skip_hidden:
        lines = lines.where(is_visible(F.col(keys[-1])))
    data = lines.where(~is_comment(F.col("line")))
    if "offsets" in lines.columns:
        return data
    data = spread(data)
    if offsets is not None and not callable(offsets):
        return data.withColumn("offsets", F.array(*map(F.lit, offsets)))
    layout = offsets or layout_offsets
    layouts = file_headers(lines, keys, header).select(*keys, layout(F.col("header")).alias("offsets"))
    found = attach_layouts(data, layouts, keys)
    if offsets is None:
        return found
    return found.withColumn("offsets", F.coalesce("offsets", layout(F.lit(None).cast("string"))))


def split_lines(
    lines: DataFrame, keys: Sequence[str] = ("path",), *, skip_hidden: bool = True
) -> DataFrame:
    """Data lines of files with a usable layout, cut into a ``cells`` array."""
    data = data_lines_with_layout(lines, keys, skip_hidden=skip_hidden)
    data = data.where(F.col("offsets").isNotNull() & layout_is_usable(F.col("offsets")))
    cells = cut_cells(F.col("line"), F.col("offsets"))
    return data.select(*keys, "line_number", F.array(*cells).alias("cells"))


def parse_lines(
    lines: DataFrame,
    keys: Sequence[str] = ("path",),
    *,
    skip_hidden: bool = True,
    fields: Sequence[tuple[str, DataType]] = OBSERVATION_FIELDS,
    header: str = HEADER_PATTERN,
    offsets: Offsets | None = None,
) -> DataFrame:
    """Parse data lines into typed rows, classifying every line.

    The rows are observations unless ``fields`` names other columns and types (strings,
    doubles, timestamps).  Columns lie where each file's ``header`` line puts them, or at the
    given ``offsets``: a rising list for all files, or a function from a file's header line
    (null if it has none) to its list.  n offsets cut n - 1 cells; with n - 1 offsets the last
    cell runs to the end of the line.

    Returns ``keys``, ``line_number``, ``line``, ``status``, ``reason`` and the
    typed fields.  ``status`` is ``ok`` for a readable line,
    ``no_header`` for a line of a file without header, ``bad_layout`` when the
    header does not yield one offset per field (and maybe one more), and ``malformed`` when a non-empty
    timestamp or number cell cannot be read; ``reason`` names the offending
    cells.  Comment lines are not returned.
    """
    data = data_lines_with_layout(
        lines, keys, skip_hidden=skip_hidden, header=header, offsets=offsets
    )
    places, count = F.col("offsets"), len(fields)
    cells = cut_cells(F.col("line"), places, count)
    cell_cols = [f"_c{j}" for j in range(count)]
    cut = data.select(
        *keys,
        "line_number",
        "line",
        places.isNotNull().alias("_has_header"),
        F.coalesce(layout_is_usable(places, count), F.lit(False)).alias("_usable"),
        *[c.alias(name) for c, name in zip(cells, cell_cols)],
    )
    ok_cols = [f"_ok{j}" for j in range(count)]
    checked = cut.select(
        *keys,
        "line_number",
        "line",
        "_has_header",
        "_usable",
        *cell_cols,
        *[
            is_readable(F.col(name), dtype).alias(ok)
            for name, ok, (_, dtype) in zip(cell_cols, ok_cols, fields)
        ],
    )
    bad = [
        F.when(~F.col(ok), F.concat(F.lit(f"{field}="), F.col(name)))
        for name, ok, (field, _) in zip(cell_cols, ok_cols, fields)
    ]
    all_ok = F.lit(True)
    for ok in ok_cols:
        all_ok = all_ok & F.col(ok)
    reason = F.concat_ws("; ", *bad)
    status = (
        F.when(~F.col("_has_header"), F.lit("no_header"))
        .when(~F.col("_usable"), F.lit("bad_layout"))
        .when(~all_ok, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    typed = checked.select(
        "*",
        *[
            F.when(F.col("_usable"), cast_cell(F.col(name), dtype)).alias(field)
            for name, (field, dtype) in zip(cell_cols, fields)
        ],
    )
    parsed = typed.select(
        *keys,
        "line_number",
        "line",
        status.alias("status"),
        F.when(status == "malformed", reason)
        .when(status == "no_header", F.lit("file has no header line"))
        .when(status == "bad_layout", F.lit(f"header gives neither {count} nor {count + 1} column offsets"))
        .alias("reason"),
        *(name for name, _ in fields),
    )
    # Callers filter on ``status``.  Catalyst would push such a filter below this
    # projection and cut every cell twice (once for the filter, once for the
    # output); passing each row through a one-element generator keeps the
    # computed row whole, so the filter sits on top of it.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def accepted(
    parsed: DataFrame, keys: Sequence[str] = ("path",), columns: Sequence[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Readable lines as observation rows (or other ``columns``), led by the file key and line number."""
    return parsed.where(F.col("status") == "ok").select(*keys, "line_number", *columns)


def quarantined(parsed: DataFrame, keys: Sequence[str] = ("path",)) -> DataFrame:
    """Unreadable lines with the reason: ``keys``, line number, raw line, status, reason."""
    return parsed.where(F.col("status") != "ok").select(
        *keys, "line_number", "line", "status", "reason"
    )


def malformed_cells(lines: DataFrame, keys: Sequence[str] = ("path",)) -> DataFrame:
    """One row per cell that cannot be read as its field's type.

    ``keys``, ``line_number``, ``field`` (upper-case name) and ``cell`` (the
    stripped text).  Only files with a usable layout have cells.
    """
    split = split_lines(lines, keys)
    checks = F.array(
        *[
            F.when(
                is_malformed(F.col("cells")[j], dtype),
                F.struct(
                    F.lit(field).alias("field"),
                    F.col("cells")[j].alias("cell"),
                ),
            )
            for j, (field, dtype) in enumerate(OBSERVATION_FIELDS)
            if field != "U_BOOL_10"
        ]
    )
    bad = F.filter(checks, lambda x: x.isNotNull())
    return (
        split.select(*keys, "line_number", F.explode(bad).alias("bad"))
        .select(*keys, "line_number", "bad.field", "bad.cell")
    )


def strict_observations(lines: DataFrame, keys: Sequence[str] = ("path",)) -> DataFrame:
    """Observations from text, failing the whole job on any malformed cell.

    Every cell of every data line of every visible file with a usable layout is
    checked, whatever columns the caller later keeps: the check sits in a
    filter, which column pruning cannot remove.  The error names the file, the
    line and the offending value.
    """
    parsed = parse_lines(lines, keys)
    where = F.concat_ws(":", *[F.col(k) for k in keys], F.col("line_number").cast("string"))
    keep = F.when(
        F.col("status") == "malformed",
        F.raise_error(F.concat(F.lit("malformed cell at "), where, F.lit(": "), F.col("reason"))),
    ).otherwise(F.col("status") == "ok")
    return parsed.where(keep).select(*OBSERVATION_COLUMNS)
