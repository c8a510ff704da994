"""Column names, types and default parameters shared by every job.

An observation is one reading of one weather station: seventeen flat, nullable
fields.  Names and types are fixed; when readings come from fixed-width text the
column positions are inferred per file from its header line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The seventeen observation fields, in file order, with their Spark types.
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("DTG", T.TimestampNTZType()),
    ("LOCATION", T.StringType()),
    ("NAME", T.StringType()),
    ("LATITUDE", T.DoubleType()),
    ("LONGITUDE", T.DoubleType()),
    ("ALTITUDE", T.DoubleType()),
    ("U_BOOL_10", T.StringType()),
    ("T_DRYB_10", T.DoubleType()),
    ("TN_10CM_PAST_6H_10", T.DoubleType()),
    ("T_DEWP_10", T.DoubleType()),
    ("T_DEWP_SEA_10", T.DoubleType()),
    ("T_DRYB_SEA_10", T.DoubleType()),
    ("TN_DRYB_10", T.DoubleType()),
    ("T_WETB_10", T.DoubleType()),
    ("TX_DRYB_10", T.DoubleType()),
    ("U_10", T.DoubleType()),
    ("U_SEA_10", T.DoubleType()),
]

OBSERVATION_COLUMNS: list[str] = [name for name, _ in OBSERVATION_FIELDS]

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in OBSERVATION_FIELDS]
)

# Columns the heatwave analysis reads from an observation table.
TIME_COL = "DTG"
STATION_COL = "LOCATION"
VALUE_COL = "TX_DRYB_10"

# The per-heatwave report, with and without the leading station column.
REPORT_COLUMNS = [
    "from_date",
    "to_date",
    "duration_in_days",
    "number_of_tropical_days",
    "max_temperature",
]
STATION_REPORT_COLUMNS = ["location", *REPORT_COLUMNS]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType(), True),
        T.StructField("from_date", T.DateType(), True),
        T.StructField("to_date", T.DateType(), True),
        T.StructField("duration_in_days", T.LongType(), True),
        T.StructField("number_of_tropical_days", T.LongType(), True),
        T.StructField("max_temperature", T.DoubleType(), True),
    ]
)


@dataclass(frozen=True)
class HeatwaveCriteria:
    """What makes a run of warm days a heatwave.

    A warm day has a daily maximum strictly above ``threshold``; a tropical day
    strictly above ``tropical_threshold``.  A heatwave is a maximal run of
    consecutive warm days lasting at least ``min_days`` with at least
    ``min_tropical_days`` tropical days among them.  The defaults are the usual
    Dutch figures (25 °C, 30 °C, five days, three tropical days).
    """

    threshold: float = 25.0
    tropical_threshold: float = 30.0
    min_days: int = 5
    min_tropical_days: int = 3


DEFAULT_CRITERIA = HeatwaveCriteria()
