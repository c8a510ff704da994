"""Column expressions that read text cells as typed values.

All of them are built-in Spark expressions (``btrim``, one regular expression
per cell, ``try_cast``, ``try_make_timestamp_ntz``), so parsing stays inside
the JVM and whole-stage code generation; no Python runs per row.  A cell that cannot be read gives
null, and :func:`is_malformed` tells such a cell apart from an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.strip() sees it: the ASCII blanks and controls
# \t \n \x0b \x0c \r, the separators \x1c-\x1f, and the Unicode spaces
# \x85 \xa0 \u1680 \u2000-\u200a \u2028 \u2029 \u202f \u205f \u3000.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# year-month-day hour:minute:second; four-digit year, other leading zeros
# optional.  Spark's string-to-timestamp cast reads exactly this shape (with one
# blank between date and time) and rejects impossible dates and times.
_TIMESTAMP = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
_TIMESTAMP_WIDE = r"^\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}$"

# A decimal with optional sign, fraction and exponent, or nan / inf / infinity
# in any case; no thousands separators, decimal commas, underscores or suffixes.
_NUMBER = r"(?i)^[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|nan|inf|infinity)$"


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space: blanks, tabs, carriage returns, Unicode spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_timestamp(cell: Column) -> Column:
    """Read ``yyyy-M-d H:m:s`` as ``TIMESTAMP_NTZ``; null if empty or not a real time.

    Hours run 0-23, minutes and seconds 0-59, and the date must exist
    (no 30 February).  Any white space may separate date and time.
    """
    return F.when(cell.rlike(_TIMESTAMP), cell.try_cast(T.TimestampNTZType())).when(
        cell.rlike(_TIMESTAMP_WIDE),
        F.regexp_replace(cell, r"\s+", " ").try_cast(T.TimestampNTZType()),
    )


def parse_double(cell: Column) -> Column:
    """Read a decimal number, ``nan`` or ``inf``/``infinity`` (any case, signed) as a double.

    Thousands separators, decimal commas, underscores and type suffixes are not
    numbers; such a cell gives null.  Spark's cast reads all accepted forms but
    a signed ``nan``, which the coalesce supplies.
    """
    return F.when(
        cell.rlike(_NUMBER),
        F.coalesce(cell.try_cast(T.DoubleType()), F.lit(float("nan"))),
    )


def parse_cell(cell: Column, dtype: T.DataType) -> Column:
    """Typed value of a stripped cell: null when empty; strings pass through."""
    if isinstance(dtype, T.StringType):
        return cell
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(cell)
    if isinstance(dtype, T.DoubleType):
        return parse_double(cell)
    raise TypeError(f"no text reader for {dtype.simpleString()}")


def is_malformed(cell: Column, dtype: T.DataType, value: Column | None = None) -> Column:
    """True for a non-empty cell that cannot be read as ``dtype``.

    ``value`` is the already parsed cell, when the caller has it.
    """
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    if value is None:
        value = parse_cell(cell, dtype)
    return (cell != F.lit("")) & value.isNull()


def is_readable(cell: Column, dtype: T.DataType) -> Column:
    """True for an empty cell or one that reads as ``dtype`` (strings always read)."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.DoubleType):
        return (cell == F.lit("")) | cell.rlike(_NUMBER)
    return (cell == F.lit("")) | parse_cell(cell, dtype).isNotNull()


def cast_cell(cell: Column, dtype: T.DataType) -> Column:
    """The value of a cell already known to be readable: a plain cast, no pattern check.

    Null for an empty cell.  On a cell that :func:`is_readable` rejects the
    result is meaningless; callers keep such lines out.
    """
    if isinstance(dtype, T.StringType):
        return cell
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.coalesce(
            cell.try_cast(T.TimestampNTZType()),
            F.regexp_replace(cell, r"\s+", " ").try_cast(T.TimestampNTZType()),
        )
    if isinstance(dtype, T.DoubleType):
        return F.when(
            cell != F.lit(""),
            F.coalesce(cell.try_cast(T.DoubleType()), F.lit(float("nan"))),
        )
    raise TypeError(f"no text reader for {dtype.simpleString()}")
