"""Data-quality checks on the observation table.

Repeated deliveries, re-delivered corrections, impossible values, sensor jumps
and holes in the record.  Groupings key on (station, time) or (station, day),
never on the station alone, so a station holding a large share of all readings
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canicule.schema import OBSERVATION_COLUMNS


def dedup_observations(observations: DataFrame) -> DataFrame:
    """One row per distinct reading (all 17 fields equal; null equals null, NaN equals NaN).

    Repeats are rare, so rows are dealt out before any are dropped: a first look for repeats
    within each file would hold all distinct rows of the file in memory and drop hardly any.
    """
    return observations.select(*OBSERVATION_COLUMNS).repartition(*OBSERVATION_COLUMNS).dropDuplicates()


def _keyed(observations: DataFrame) -> DataFrame:
    return observations.where(F.col("LOCATION").isNotNull() & F.col("DTG").isNotNull())


def duplicate_reading_keys(observations: DataFrame) -> DataFrame:
    """Station-times reported more than once: copies, distinct values, whether identical.

    The distinct temperatures of a station-time are few and are gathered as a set: a distinct
    count would shuffle all readings a second time.
    """
    tx = F.col("TX_DRYB_10")
    # A set would keep every NaN, as none equals another, so they count apart.
    numbers, any_nan = F.collect_set(F.when(~F.isnan(tx), tx)), F.bool_or(F.isnan(tx))
    reading = F.struct(*[c for c in OBSERVATION_COLUMNS if c not in ("LOCATION", "DTG")])
    return (
        _keyed(observations)
        .groupBy(F.col("LOCATION").alias("location"), F.col("DTG").alias("dtg"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.size(numbers) + any_nan.cast("int")).cast("bigint").alias("distinct_tx"),
            (F.min(reading) == F.max(reading)).alias("identical"),
        )
        .where(F.col("rows") > 1)
        .select("location", "dtg", "rows", "distinct_tx", "identical")
    )


def conflicting_readings(observations: DataFrame) -> DataFrame:
    """Station-times whose copies disagree on the temperature, with the spread."""
    tx = F.col("TX_DRYB_10")
    real = F.when(~F.isnan(tx), tx)
    return (
        _keyed(observations)
        .groupBy(F.col("LOCATION").alias("location"), F.col("DTG").alias("dtg"))
        .agg(
            F.min(real).alias("min_tx"),
            F.max(real).alias("max_tx"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("min_tx") < F.col("max_tx"))
        .select(
            "location",
            "dtg",
            "min_tx",
            "max_tx",
            (F.col("max_tx") - F.col("min_tx")).alias("spread"),
            "rows",
        )
    )


def implausible_readings(observations: DataFrame) -> DataFrame:
    """One row per reading and failed physical consistency check.

    ``min_above_max`` (TN_DRYB_10 > TX_DRYB_10), ``dew_above_air``
    (T_DEWP_10 > T_DRYB_10), ``humidity_range`` (U_10 outside 0-100) and
    ``temperature_range`` (TX_DRYB_10 NaN or outside -60..60), each only when
    its values are present.
    """
    tx, tn = F.col("TX_DRYB_10"), F.col("TN_DRYB_10")
    dew, air, hum = F.col("T_DEWP_10"), F.col("T_DRYB_10"), F.col("U_10")

    def check(name: str, failed, value):
        return F.when(F.coalesce(failed, F.lit(False)), F.struct(F.lit(name).alias("check"), value.alias("value")))

    checks = F.array(
        check("min_above_max", tn > tx, tn),
        check("dew_above_air", dew > air, dew),
        check("humidity_range", (hum < 0) | (hum > 100), hum),
        check("temperature_range", F.isnan(tx) | (tx < -60) | (tx > 60), tx),
    )
    return observations.select(
        "DTG", "LOCATION", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c")
    ).select("DTG", "LOCATION", "c.check", "c.value")


def station_days(observations: DataFrame) -> DataFrame:
    """Distinct (station, day) pairs with the day's maximum, null stations and times left out."""
    return (
        _keyed(observations)
        .groupBy(F.col("LOCATION").alias("location"), F.to_date("DTG").alias("date"))
        .agg(F.max("TX_DRYB_10").alias("max_temperature"))
    )


def station_coverage(observations: DataFrame) -> DataFrame:
    """Per station: first and last day, days with data, days with a maximum, missing days."""
    return (
        station_days(observations)
        .groupBy("location")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days_with_data"),
            F.count("max_temperature").alias("days_with_max"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("days_with_data")).cast("bigint"),
        )
    )


def missing_day_gaps(observations: DataFrame) -> DataFrame:
    """Each stretch of days without readings between two reported days of a station."""
    w = Window.partitionBy("location").orderBy("date")
    return (
        station_days(observations)
        .withColumn("_next", F.lead("date").over(w))
        .where(F.datediff("_next", "date") > 1)
        .select(
            "location",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.datediff("_next", "date") - 1).alias("missing_days"),
        )
    )


def daily_summary(observations: DataFrame) -> DataFrame:
    """Per station-day: readings, readings with a value, min, max and mean temperature."""
    tx = F.col("TX_DRYB_10")
    return observations.groupBy(
        F.col("LOCATION").alias("location"), F.to_date("DTG").alias("date")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(tx).alias("valid_readings"),
        F.min(tx).alias("min_temperature"),
        F.max(tx).alias("max_temperature"),
        F.avg(tx).alias("mean_temperature"),
    )


def hourly_max(observations: DataFrame) -> DataFrame:
    """Per station and whole hour: highest reading and number of readings."""
    ts = F.col("DTG")
    hour = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
    return (
        observations.where(ts.isNotNull())
        .groupBy(F.col("LOCATION").alias("location"), hour.alias("hour"))
        .agg(F.max("TX_DRYB_10").alias("max_temperature"), F.count(F.lit(1)).alias("readings"))
    )


def reading_spikes(
    observations: DataFrame, max_gap_seconds: int = 3600, min_jump: float = 8.0
) -> DataFrame:
    """Jumps of more than ``min_jump`` degrees between readings at most an hour apart.

    Readings are first reduced to one value per station and time (the largest).
    The predecessor of a reading is found with a window per station *and day*,
    so even a station with a large share of all readings is spread over one
    window partition per day.  Readings from the last ``max_gap_seconds`` of a
    day are also placed, as carried rows, in the next day's partition: a
    predecessor further back is more than ``max_gap_seconds`` away and never
    makes a spike.  One scan, no self-join.
    """
    tx = F.col("TX_DRYB_10")
    per_time = (
        _keyed(observations)
        .where(tx.isNotNull() & ~F.isnan(tx))
        .groupBy(F.col("LOCATION").alias("location"), F.col("DTG").alias("dtg"))
        .agg(F.max(tx).alias("tx"))
    )
    day = F.to_date("dtg")
    late = F.col("dtg") >= F.to_timestamp_ntz(F.date_add(day, 1)) - F.make_dt_interval(
        secs=F.lit(max_gap_seconds)
    )
    own = F.struct(day.alias("d"), F.lit(False).alias("carried"))
    carry = F.struct(F.date_add(day, 1).alias("d"), F.lit(True).alias("carried"))
    slots = F.when(late, F.array(own, carry)).otherwise(F.array(own))
    placed = per_time.select("location", "dtg", "tx", F.explode(slots).alias("_slot")).select(
        "location",
        "dtg",
        "tx",
        F.col("_slot.d").alias("_day"),
        F.col("_slot.carried").alias("_carried"),
    )
    w = Window.partitionBy("location", "_day").orderBy("dtg")
    linked = placed.withColumn("prev_dtg", F.lag("dtg").over(w)).withColumn(
        "prev_tx", F.lag("tx").over(w)
    )
    window_start = F.col("dtg") - F.make_dt_interval(secs=F.lit(max_gap_seconds))
    return linked.where(
        ~F.col("_carried")
        & F.col("prev_dtg").isNotNull()
        & (F.col("prev_dtg") >= window_start)
        & (F.abs(F.col("tx") - F.col("prev_tx")) > min_jump)
    ).select(
        "location", "dtg", "tx", "prev_dtg", "prev_tx", (F.col("tx") - F.col("prev_tx")).alias("jump")
    )


def approx_stations_per_month(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and approximate distinct stations per calendar month.

    The station count is a HyperLogLog++ estimate (``rsd`` relative standard
    deviation): fixed-size sketches merged across tasks, whatever the number
    of stations.
    """
    ts = F.col("DTG")
    return (
        _keyed(observations)
        .groupBy(F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("LOCATION", rsd).alias("stations"),
        )
    )


# SQL statements of the checks above over an ``observations`` view, used by the tests.
DAILY_SUMMARY_SQL = """
SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, count(*) AS readings,
       count(TX_DRYB_10) AS valid_readings, min(TX_DRYB_10) AS min_temperature,
       max(TX_DRYB_10) AS max_temperature, avg(TX_DRYB_10) AS mean_temperature
FROM observations GROUP BY 1, 2
"""

HOURLY_MAX_SQL = """
SELECT LOCATION AS location, date_trunc('hour', DTG) AS hour, max(TX_DRYB_10) AS max_temperature,
       count(*) AS readings
FROM observations WHERE DTG IS NOT NULL GROUP BY 1, 2
"""

CONFLICTING_READINGS_SQL = """
SELECT LOCATION AS location, DTG AS dtg,
       min(TX_DRYB_10) FILTER (WHERE NOT isnan(TX_DRYB_10)) AS min_tx,
       max(TX_DRYB_10) FILTER (WHERE NOT isnan(TX_DRYB_10)) AS max_tx,
       max_tx - min_tx AS spread, count(*) AS rows
FROM observations WHERE LOCATION IS NOT NULL AND DTG IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT TX_DRYB_10) FILTER (WHERE NOT isnan(TX_DRYB_10)) >= 2
"""

STATION_COVERAGE_SQL = """
WITH d AS (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS tx
  FROM observations WHERE LOCATION IS NOT NULL AND DTG IS NOT NULL GROUP BY 1, 2
)
SELECT location, min(date) AS first_date, max(date) AS last_date, count(*) AS days_with_data,
       count(tx) AS days_with_max,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days
FROM d GROUP BY 1
"""

MISSING_DAY_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT LOCATION AS location, CAST(DTG AS DATE) AS date
  FROM observations WHERE LOCATION IS NOT NULL AND DTG IS NOT NULL
), n AS (SELECT *, lead(date) OVER (PARTITION BY location ORDER BY date) AS nxt FROM d)
SELECT location, date + 1 AS gap_start, nxt - 1 AS gap_end,
       CAST(date_diff('day', date, nxt) - 1 AS INT) AS missing_days
FROM n WHERE date_diff('day', date, nxt) > 1
"""

READING_SPIKES_SQL = """
WITH t AS (
  SELECT LOCATION AS location, DTG AS dtg, max(TX_DRYB_10) AS tx FROM observations
  WHERE LOCATION IS NOT NULL AND DTG IS NOT NULL AND TX_DRYB_10 IS NOT NULL AND NOT isnan(TX_DRYB_10)
  GROUP BY 1, 2
), p AS (
  SELECT *, lag(dtg) OVER w AS prev_dtg, lag(tx) OVER w AS prev_tx FROM t
  WINDOW w AS (PARTITION BY location ORDER BY dtg)
)
SELECT location, dtg, tx, prev_dtg, prev_tx, tx - prev_tx AS jump FROM p
WHERE prev_dtg IS NOT NULL AND dtg - prev_dtg <= INTERVAL 1 HOUR AND abs(tx - prev_tx) > 8.0
"""

DUPLICATE_READING_KEYS_SQL = """
SELECT LOCATION AS location, DTG AS dtg, count(*) AS rows, count(DISTINCT TX_DRYB_10) AS distinct_tx,
       count(DISTINCT (DTG, LOCATION, NAME, LATITUDE, LONGITUDE, ALTITUDE, U_BOOL_10, T_DRYB_10,
             TN_10CM_PAST_6H_10, T_DEWP_10, T_DEWP_SEA_10, T_DRYB_SEA_10, TN_DRYB_10, T_WETB_10,
             TX_DRYB_10, U_10, U_SEA_10)) = 1 AS identical
FROM observations WHERE LOCATION IS NOT NULL AND DTG IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

DEDUP_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations"

IMPLAUSIBLE_READINGS_SQL = """
SELECT DTG, LOCATION, 'min_above_max' AS "check", TN_DRYB_10 AS value FROM observations
  WHERE TN_DRYB_10 > TX_DRYB_10
UNION ALL SELECT DTG, LOCATION, 'dew_above_air', T_DEWP_10 FROM observations WHERE T_DEWP_10 > T_DRYB_10
UNION ALL SELECT DTG, LOCATION, 'humidity_range', U_10 FROM observations WHERE U_10 < 0 OR U_10 > 100
UNION ALL SELECT DTG, LOCATION, 'temperature_range', TX_DRYB_10 FROM observations
  WHERE isnan(TX_DRYB_10) OR TX_DRYB_10 < -60 OR TX_DRYB_10 > 60
"""
