"""Statistics over the daily series: heatwave records, climatology, trends.

All of them start from :func:`canicule.operators.daily.daily_max` (one row per
station-day), so every window below partitions a station's days, never its raw
readings: a window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.operators.daily import above, valid_days, warm_days
from canicule.operators.heatwaves import qualify, run_summaries_from_daily
from canicule.operators.runs import run_key, runs_of, summarize_runs
from canicule.schema import DEFAULT_CRITERIA, HeatwaveCriteria


def _year(c: str) -> Column:
    return F.year(F.col(c)).cast("int")


def heatwave_days(daily: DataFrame, criteria: HeatwaveCriteria = DEFAULT_CRITERIA) -> DataFrame:
    """Every day inside a heatwave: location, date, max_temperature, run_start.

    ``run_start`` is the heatwave's ``from_date``.  Runs are labelled with one
    per-station window and measured with a second window over (station, run),
    whose partitioning the first already provides, so there is one shuffle and
    no join back to the days.
    """
    warm = warm_days(daily, threshold=criteria.threshold).withColumn("_run", run_key())
    run = Window.partitionBy("location", "_run")
    tropical = above(F.col("max_temperature"), criteria.tropical_threshold)
    return (
        warm.withColumn("_days", F.count(F.lit(1)).over(run))
        .withColumn("_tropical", F.count_if(tropical).over(run))
        .withColumn("run_start", F.min("date").over(run))
        .where(
            (F.col("_days") >= criteria.min_days)
            & (F.col("_tropical") >= criteria.min_tropical_days)
        )
        .select("location", "date", "max_temperature", "run_start", "_run")
    )


def yearly_heatwave_stats(heatwaves: DataFrame) -> DataFrame:
    """Per station and year of ``from_date``: count, days, longest, hottest."""
    return (
        heatwaves.where(F.col("from_date").isNotNull())
        .groupBy("location", _year("from_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("heatwaves"),
            F.sum("duration_in_days").alias("heatwave_days"),
            F.max("duration_in_days").alias("longest"),
            F.max("max_temperature").alias("peak"),
        )
    )


def longest_warm_spell(runs: DataFrame) -> DataFrame:
    """Each station's longest warm run; ties go to the earliest start."""
    cols = ["from_date", "to_date", "duration_in_days", "number_of_tropical_days", "max_temperature"]
    rank = F.struct(F.col("duration_in_days"), (-F.unix_date("from_date")).alias("early"))
    return (
        runs.where(F.col("from_date").isNotNull())
        .groupBy("location")
        .agg(F.max_by(F.struct(*cols), rank).alias("run"))
        .select("location", *[F.col(f"run.{c}").alias(c) for c in cols])
    )


def hottest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest station-days with every tie at the cut, ranked.

    ``rank`` is 1 + the number of station-days strictly hotter.  The cut value
    (the k-th largest maximum, counting repeats) comes from a top-k that keeps
    ``k`` rows per task; rows at or above it are exactly those ranked ``<= k``.
    They hold at most ``k`` distinct values, so ranks are computed on that tiny
    table and broadcast back.
    """
    value = F.col("max_temperature")
    days = daily.where(F.col("date").isNotNull() & value.isNotNull() & ~F.isnan(value))
    cut = days.select(value).orderBy(value.desc()).limit(k).agg(F.min("max_temperature"))
    top = days.where(value >= cut.scalar())
    order = Window.orderBy(F.col("max_temperature").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        top.groupBy("max_temperature")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("rank", (F.coalesce(F.sum("n").over(order), F.lit(0)) + 1).cast("int"))
        .select("max_temperature", "rank")
    )
    return top.join(F.broadcast(ranks), "max_temperature").select(
        "location", "date", "max_temperature", "rank"
    )


def station_year_extremes(daily: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Per station and year: annual maximum, first day reaching it, warm days, days."""
    value = F.col("max_temperature")
    real = value.isNotNull() & ~F.isnan(value)
    best = F.when(real, F.struct(value.alias("v"), (-F.unix_date("date")).alias("early")))
    return (
        daily.where(F.col("date").isNotNull())
        .groupBy("location", _year("date").alias("year"))
        .agg(
            F.max(F.when(real, value)).alias("max_temperature"),
            F.max_by(F.col("date"), best).alias("first_date_of_max"),
            F.count_if(above(value, threshold)).alias("warm_days"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def warmest_station_per_day(daily: DataFrame) -> DataFrame:
    """For each date, the station or stations with the highest daily maximum."""
    days = valid_days(daily)
    tops = days.groupBy("date").agg(F.max("max_temperature").alias("_top"))
    return (
        days.join(tops, "date")
        .where(F.col("max_temperature") == F.col("_top"))
        .select("date", "location", "max_temperature")
    )


def heatwave_calendar(hw_days: DataFrame) -> DataFrame:
    """Per date: stations inside a heatwave, and their highest daily maximum."""
    return (
        hw_days.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("stations"), F.max("max_temperature").alias("peak"))
    )


def heatwave_days_per_month(
    hw_days: DataFrame, tropical_threshold: float = 30.0
) -> DataFrame:
    """Heatwave days and tropical heatwave days per station and calendar month."""
    return (
        hw_days.where(F.col("date").isNotNull())
        .groupBy("location", _year("date").alias("year"), F.month("date").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("heatwave_days"),
            F.count_if(above(F.col("max_temperature"), tropical_threshold)).alias("tropical_days"),
        )
    )


def warm_spell_length_histogram(runs: DataFrame) -> DataFrame:
    """Number of warm runs of each length per station, and how many had a tropical day."""
    return runs.groupBy("location", "duration_in_days").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("number_of_tropical_days") >= 1).alias("with_tropical"),
    )


def first_heatwave_onset_per_year(heatwaves: DataFrame) -> DataFrame:
    """Earliest heatwave start per station and year, with its end and day of year."""
    return (
        heatwaves.where(F.col("from_date").isNotNull())
        .groupBy("location", _year("from_date").alias("year"))
        .agg(
            F.min("from_date").alias("onset"),
            F.min_by("to_date", "from_date").alias("onset_end"),
            F.count(F.lit(1)).alias("heatwaves"),
        )
        .select(
            "location",
            "year",
            "onset",
            "onset_end",
            F.dayofyear("onset").cast("int").alias("onset_day_of_year"),
            "heatwaves",
        )
    )


def heatwave_intensity(hw_days: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Per heatwave: degrees above ``threshold`` summed over its days, mean maximum, length."""
    value = F.col("max_temperature")
    return hw_days.groupBy("location", "_run").agg(
        F.min("date").alias("from_date"),
        F.sum(value - F.lit(threshold)).alias("excess"),
        F.avg(value).alias("mean_max"),
        F.count(F.lit(1)).alias("duration_in_days"),
    ).drop("_run")


def monthly_climatology(daily: DataFrame) -> DataFrame:
    """Mean and highest valid daily maximum per station and calendar month, all years pooled."""
    days = valid_days(daily)
    return days.groupBy("location", F.month("date").cast("int").alias("month")).agg(
        F.avg("max_temperature").alias("mean_max"),
        F.max("max_temperature").alias("max_max"),
        F.count(F.lit(1)).alias("days"),
        F.count_distinct(F.year("date")).alias("years"),
    )


def daily_anomalies(daily: DataFrame) -> DataFrame:
    """Each valid station-day against the station's mean for that calendar date."""
    days = valid_days(daily)
    same_date = Window.partitionBy("location", F.month("date"), F.dayofmonth("date"))
    return (
        days.withColumn("normal", F.avg("max_temperature").over(same_date))
        .withColumn("years", F.count(F.lit(1)).over(same_date))
        .select(
            "location",
            "date",
            "max_temperature",
            "normal",
            (F.col("max_temperature") - F.col("normal")).alias("anomaly"),
            "years",
        )
    )


def rolling_mean_max(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of valid daily maxima over the ``days`` calendar days ending on each day."""
    valid = valid_days(daily)
    w = (
        Window.partitionBy("location")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )
    return valid.select(
        "location",
        "date",
        F.avg("max_temperature").over(w).alias(f"mean_{days}d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def percentile_threshold_heatwaves(
    daily: DataFrame, pct: int = 90, min_valid_days: int = 30, min_days: int = 3
) -> DataFrame:
    """Runs above each station's own ``pct``-th percentile daily maximum.

    The threshold is taken by nearest rank: the value at position
    ``ceil(pct/100 * n)`` of the station's ``n`` valid maxima in ascending order
    (computed in integers).  Stations with fewer than ``min_valid_days`` valid
    days are left out.  Returns runs of at least ``min_days`` days.
    """
    valid = valid_days(daily)
    order = Window.partitionBy("location").orderBy("max_temperature")
    whole = Window.partitionBy("location")
    position = (F.col("_n") * pct + 99) / 100
    thresholds = (
        valid.withColumn("_rank", F.row_number().over(order))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .where((F.col("_n") >= min_valid_days) & (F.col("_rank") == F.floor(position)))
        .select("location", F.col("max_temperature").alias("threshold"))
    )
    days = daily.join(thresholds, "location")
    runs = runs_of(
        days,
        above(F.col("max_temperature"), F.col("threshold")),
        keys=["location", "threshold"],
        aggregates=[F.max("max_temperature").alias("max_temperature")],
    )
    return runs.where(F.col("duration_in_days") >= min_days).select(
        "location", "threshold", "from_date", "to_date", "duration_in_days", "max_temperature"
    )


def threshold_sensitivity_grid(
    daily: DataFrame,
    thresholds: tuple[float, ...] = (23.0, 24.0, 25.0, 26.0, 27.0),
    min_days: tuple[int, ...] = (3, 4, 5, 6, 7),
    tropical_threshold: float = 30.0,
    min_tropical_days: int = 3,
) -> DataFrame:
    """Heatwave counts for every (threshold, min_days) pair, in one pass.

    Each station-day is repeated once per threshold it exceeds (a fixed, small
    parameter list), runs are found per (threshold, station), and every
    minimum duration is counted with a conditional aggregate.  The parameter
    grid is the left side of the final join, so pairs without heatwaves show 0.
    """
    value = F.col("max_temperature")
    low = min(thresholds)
    exploded = daily.where(above(value, low)).withColumn(
        "threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
    )
    runs = summarize_runs(
        exploded.where(above(value, F.col("threshold"))),
        tropical_threshold=tropical_threshold,
        keys=["threshold", "location"],
    ).where(F.col("number_of_tropical_days") >= min_tropical_days)
    per_min = runs.withColumn("min_days", F.explode(F.array(*[F.lit(m) for m in min_days]))).where(
        F.col("duration_in_days") >= F.col("min_days")
    )
    counts = per_min.groupBy("threshold", "min_days").agg(
        F.count(F.lit(1)).alias("heatwaves"),
        F.sum("duration_in_days").alias("heatwave_days"),
        F.count_distinct(F.struct("location")).alias("stations"),
    )
    spark = daily.sparkSession
    grid = spark.createDataFrame(
        [(float(t), int(m)) for t in thresholds for m in min_days], "threshold double, min_days int"
    )
    return grid.join(F.broadcast(counts), ["threshold", "min_days"], "left").select(
        "threshold",
        "min_days",
        F.coalesce("heatwaves", F.lit(0)).cast("bigint").alias("heatwaves"),
        F.coalesce("heatwave_days", F.lit(0)).cast("bigint").alias("heatwave_days"),
        F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
    )


def tropical_nights(observations: DataFrame, limit: float = 20.0) -> DataFrame:
    """Per station and year: days with a daily minimum, and those staying above ``limit``."""
    tn = F.col("TN_DRYB_10")
    daily_min = (
        observations.where(F.col("LOCATION").isNotNull() & F.col("DTG").isNotNull())
        .groupBy(F.col("LOCATION").alias("location"), F.to_date("DTG").alias("date"))
        .agg(F.min(F.when(~F.isnan(tn), tn)).alias("tmin"))
    )
    return daily_min.groupBy("location", _year("date").alias("year")).agg(
        F.count("tmin").alias("days"),
        F.count_if(F.col("tmin") > limit).alias("warm_nights"),
    )


def frost_spells(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive ice days (daily maximum below 0)."""
    value = F.col("max_temperature")
    ice = F.col("date").isNotNull() & F.coalesce(value < 0, F.lit(False))
    runs = runs_of(daily, ice, aggregates=[F.min(value).alias("min_max")])
    return runs.where(F.col("duration_in_days") >= min_days).select(
        "location", "from_date", "to_date", "duration_in_days", "min_max"
    )


def network_heat_days(
    daily: DataFrame, threshold: float = 25.0, tropical_threshold: float = 30.0
) -> DataFrame:
    """Per date: reporting stations, warm and tropical ones, and the warm share."""
    days = valid_days(daily)
    value = F.col("max_temperature")
    return (
        days.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("reporting"),
            F.count_if(value > threshold).alias("warm"),
            F.count_if(value > tropical_threshold).alias("tropical"),
        )
        .withColumn("share_warm", F.col("warm") / F.col("reporting"))
    )


def gap_filled_daily_max(daily: DataFrame, max_gap: int = 2) -> DataFrame:
    """Valid daily maxima with gaps of up to ``max_gap`` days filled by linear interpolation."""
    valid = valid_days(daily)
    w = Window.partitionBy("location").orderBy("date")
    nxt = (
        valid.withColumn("_d2", F.lead("date").over(w))
        .withColumn("_v2", F.lead("max_temperature").over(w))
        .withColumn("_gap", F.datediff("_d2", "date"))
    )
    filled = (
        nxt.where((F.col("_gap") >= 2) & (F.col("_gap") <= max_gap + 1))
        .withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_gap") - 1)))
        .select(
            "location",
            F.date_add("date", F.col("_k")).alias("date"),
            (
                F.col("max_temperature")
                + (F.col("_v2") - F.col("max_temperature")) * F.col("_k") / F.col("_gap")
            ).alias("max_temperature"),
            F.lit(True).alias("filled"),
        )
    )
    kept = valid.select("location", "date", "max_temperature", F.lit(False).alias("filled"))
    return kept.unionByName(filled)


def warming_trend(daily: DataFrame, min_days_per_year: int = 30) -> DataFrame:
    """Least-squares slope of each station's annual mean daily maximum, per year."""
    yearly = (
        valid_days(daily)
        .groupBy("location", _year("date").alias("year"))
        .agg(F.avg("max_temperature").alias("mean"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_days_per_year)
    )
    return (
        yearly.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope(F.col("mean"), F.col("year").cast("double")).alias("slope"),
        )
        .where(F.col("years") >= 2)
    )


def run_summaries(daily: DataFrame, criteria: HeatwaveCriteria = DEFAULT_CRITERIA) -> DataFrame:
    """Every warm run (re-exported for the jobs of this module)."""
    return run_summaries_from_daily(daily, criteria)


def heatwaves(daily: DataFrame, criteria: HeatwaveCriteria = DEFAULT_CRITERIA) -> DataFrame:
    """Qualifying runs (re-exported for the jobs of this module)."""
    return qualify(run_summaries_from_daily(daily, criteria), criteria)


def approx_quantiles(
    daily: DataFrame,
    fractions: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of each station's valid daily maxima, and their count.

    ``percentile_approx`` keeps a bounded sketch per station and group, merged
    across tasks; its rank error is at most ``1/accuracy`` of the count, and
    every reported value is one of the station's maxima.
    """
    q = F.percentile_approx("max_temperature", list(fractions), accuracy)
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return (
        valid_days(daily)
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("location", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def station_heatwave_summary(daily: DataFrame, heatwaves: DataFrame) -> DataFrame:
    """Every station code (null and empty included) with its heatwave totals, 0 if none.

    The station list comes from the daily series, which holds every station
    code that has any reading, so the readings are scanned once.
    """
    stations = daily.select("location").distinct()
    totals = heatwaves.groupBy("location").agg(
        F.count(F.lit(1)).alias("heatwaves"),
        F.sum("duration_in_days").alias("heatwave_days"),
        F.sum("number_of_tropical_days").alias("tropical_days"),
        F.min("from_date").alias("first_from"),
        F.max("to_date").alias("last_to"),
        F.max("max_temperature").alias("peak"),
    )
    joined = stations.join(
        totals.withColumnRenamed("location", "_loc"),
        stations["location"].eqNullSafe(F.col("_loc")),
        "left",
    )
    return joined.select(
        "location",
        F.coalesce("heatwaves", F.lit(0)).cast("bigint").alias("heatwaves"),
        F.coalesce("heatwave_days", F.lit(0)).cast("bigint").alias("heatwave_days"),
        F.coalesce("tropical_days", F.lit(0)).cast("bigint").alias("tropical_days"),
        "first_from",
        "last_to",
        "peak",
    )


# SQL statements of the statistics above over an ``observations`` view (and a
# ``heatwaves`` subquery built from the heatwave SQL), used by the tests.
_VALID_DAYS = """
SELECT * FROM (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS tx
  FROM observations GROUP BY 1, 2
) WHERE location IS NOT NULL AND date IS NOT NULL AND tx IS NOT NULL AND NOT isnan(tx)
"""

YEARLY_HEATWAVE_STATS_SQL = """
SELECT location, CAST(year(from_date) AS INT) AS year, count(*) AS heatwaves,
       CAST(sum(duration_in_days) AS BIGINT) AS heatwave_days,
       max(duration_in_days) AS longest, max(max_temperature) AS peak
FROM ({heatwaves}) WHERE from_date IS NOT NULL GROUP BY 1, 2
"""

HOTTEST_DAYS_SQL = """
WITH d AS (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS tx
  FROM observations GROUP BY 1, 2
), v AS (SELECT * FROM d WHERE date IS NOT NULL AND tx IS NOT NULL AND NOT isnan(tx))
SELECT location, date, tx AS max_temperature, CAST(rank AS INT) AS rank FROM (
  SELECT *, rank() OVER (ORDER BY tx DESC) AS rank FROM v
) WHERE rank <= 10
"""

STATION_YEAR_EXTREMES_SQL = """
WITH d AS (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS tx
  FROM observations GROUP BY 1, 2
), y AS (
  SELECT location, CAST(year(date) AS INT) AS year,
         max(tx) FILTER (WHERE tx IS NOT NULL AND NOT isnan(tx)) AS mx,
         count(*) FILTER (WHERE tx > 25) AS warm_days, count(*) AS days
  FROM d WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT y.location, y.year, y.mx AS max_temperature,
       (SELECT min(date) FROM d WHERE d.location IS NOT DISTINCT FROM y.location
          AND year(d.date) = y.year AND d.tx = y.mx) AS first_date_of_max,
       y.warm_days, y.days
FROM y
"""

WARMEST_STATION_PER_DAY_SQL = f"""
WITH v AS ({_VALID_DAYS}), m AS (SELECT date, max(tx) AS mx FROM v GROUP BY date)
SELECT v.date, v.location, v.tx AS max_temperature FROM v JOIN m USING (date) WHERE v.tx = m.mx
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT location, CAST(month(date) AS INT) AS month, avg(tx) AS mean_max, max(tx) AS max_max,
       count(*) AS days, count(DISTINCT year(date)) AS years
FROM ({_VALID_DAYS}) GROUP BY 1, 2
"""

NETWORK_HEAT_DAYS_SQL = f"""
SELECT date, count(*) AS reporting, count(*) FILTER (WHERE tx > 25) AS warm,
       count(*) FILTER (WHERE tx > 30) AS tropical,
       (count(*) FILTER (WHERE tx > 25)) / count(*) AS share_warm
FROM ({_VALID_DAYS}) GROUP BY 1
"""

ROLLING_7DAY_MEAN_MAX_SQL = f"""
SELECT a.location, a.date, avg(b.tx) AS mean_7d, CAST(count(*) AS INT) AS days_in_window
FROM ({_VALID_DAYS}) a JOIN ({_VALID_DAYS}) b
  ON a.location = b.location AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY 1, 2
"""

TROPICAL_NIGHTS_SQL = """
WITH d AS (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS date,
         min(TN_DRYB_10) FILTER (WHERE NOT isnan(TN_DRYB_10)) AS tmin
  FROM observations WHERE LOCATION IS NOT NULL AND DTG IS NOT NULL GROUP BY 1, 2
)
SELECT location, CAST(year(date) AS INT) AS year, count(tmin) AS days,
       count(*) FILTER (WHERE tmin > 20) AS warm_nights
FROM d GROUP BY 1, 2
"""

FROST_SPELLS_SQL = """
WITH d AS (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS tx
  FROM observations GROUP BY 1, 2
), ice AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INT) AS anchor
  FROM d WHERE date IS NOT NULL AND tx < 0 AND NOT isnan(tx)
)
SELECT location, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
       min(tx) AS min_max
FROM ice GROUP BY location, anchor HAVING count(*) >= 3
"""

STATION_HEATWAVE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT LOCATION AS location FROM observations),
h AS ({heatwaves})
SELECT s.location, count(h.duration_in_days) AS heatwaves,
       CAST(coalesce(sum(h.duration_in_days), 0) AS BIGINT) AS heatwave_days,
       CAST(coalesce(sum(h.number_of_tropical_days), 0) AS BIGINT) AS tropical_days,
       min(h.from_date) AS first_from, max(h.to_date) AS last_to, max(h.max_temperature) AS peak
FROM s LEFT JOIN h ON s.location IS NOT DISTINCT FROM h.location GROUP BY 1
"""

_DAILY = """
SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS tx
FROM observations GROUP BY 1, 2
"""

_HEATWAVE_DAYS = f"""
SELECT d.location, d.date, d.tx, h.from_date
FROM ({_DAILY}) d JOIN ({{heatwaves}}) h
  ON d.location IS NOT DISTINCT FROM h.location AND d.date BETWEEN h.from_date AND h.to_date
"""

HEATWAVE_CALENDAR_SQL = f"""
SELECT date, count(*) AS stations, max(tx) AS peak FROM ({_HEATWAVE_DAYS}) GROUP BY 1
"""

HEATWAVE_DAYS_PER_MONTH_SQL = f"""
SELECT location, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       count(*) AS heatwave_days, count(*) FILTER (WHERE tx > 30) AS tropical_days
FROM ({_HEATWAVE_DAYS}) GROUP BY 1, 2, 3
"""

HEATWAVE_INTENSITY_SQL = f"""
SELECT location, from_date, sum(tx - 25) AS excess, avg(tx) AS mean_max, count(*) AS duration_in_days
FROM ({_HEATWAVE_DAYS}) GROUP BY 1, 2
"""

FIRST_HEATWAVE_ONSET_SQL = """
SELECT location, CAST(year(from_date) AS INT) AS year, min(from_date) AS onset,
       arg_min(to_date, from_date) AS onset_end, CAST(dayofyear(min(from_date)) AS INT) AS onset_day_of_year,
       count(*) AS heatwaves
FROM ({heatwaves}) WHERE from_date IS NOT NULL GROUP BY 1, 2
"""

WARM_SPELL_LENGTH_HISTOGRAM_SQL = """
SELECT location, duration_in_days, count(*) AS runs,
       count(*) FILTER (WHERE number_of_tropical_days >= 1) AS with_tropical
FROM ({runs}) GROUP BY 1, 2
"""

THRESHOLD_SENSITIVITY_GRID_SQL = f"""
WITH grid AS (
  SELECT CAST(t AS DOUBLE) AS threshold, CAST(m AS INT) AS min_days
  FROM range(23, 28) r(t), range(3, 8) s(m)
), w AS (
  SELECT g.threshold, d.location, d.date, d.tx,
         d.date - CAST(row_number() OVER (PARTITION BY g.threshold, d.location ORDER BY d.date) AS INT) AS anchor
  FROM (SELECT DISTINCT threshold FROM grid) g JOIN ({_DAILY}) d ON d.tx > g.threshold
), r AS (
  SELECT threshold, location, count(*) AS dur, count(*) FILTER (WHERE tx > 30) AS trop
  FROM w GROUP BY threshold, location, anchor
)
SELECT g.threshold, g.min_days, count(r.dur) AS heatwaves,
       CAST(coalesce(sum(r.dur), 0) AS BIGINT) AS heatwave_days,
       count(DISTINCT CASE WHEN r.dur IS NOT NULL THEN coalesce(r.location, '<null>') END) AS stations
FROM grid g LEFT JOIN r ON r.threshold = g.threshold AND r.dur >= g.min_days AND r.trop >= 3
GROUP BY 1, 2
"""

PERCENTILE_THRESHOLD_HEATWAVES_SQL = f"""
WITH v AS ({_VALID_DAYS}),
ranked AS (
  SELECT location, tx, row_number() OVER (PARTITION BY location ORDER BY tx) AS rn,
         count(*) OVER (PARTITION BY location) AS n
  FROM v
), th AS (SELECT location, tx AS threshold FROM ranked WHERE n >= 30 AND rn = (9 * n + 9) // 10),
w AS (
  SELECT d.location, th.threshold, d.date, d.tx,
         d.date - CAST(row_number() OVER (PARTITION BY d.location ORDER BY d.date) AS INT) AS anchor
  FROM ({_DAILY}) d JOIN th ON d.location = th.location WHERE d.tx > th.threshold
)
SELECT location, threshold, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
       max(tx) AS max_temperature
FROM w GROUP BY location, threshold, anchor HAVING count(*) >= 3
"""

GAP_FILLED_DAILY_MAX_SQL = f"""
WITH v AS ({_VALID_DAYS}),
n AS (SELECT *, lead(date) OVER w AS d2, lead(tx) OVER w AS v2 FROM v
      WINDOW w AS (PARTITION BY location ORDER BY date))
SELECT location, date, tx AS max_temperature, false AS filled FROM v
UNION ALL
SELECT location, CAST(date + CAST(k AS INT) AS DATE) AS date,
       tx + (v2 - tx) * k / date_diff('day', date, d2) AS max_temperature, true AS filled
FROM n, range(1, 3) r(k)
WHERE date_diff('day', date, d2) BETWEEN 2 AND 3 AND k < date_diff('day', date, d2)
"""

DAILY_ANOMALIES_SQL = f"""
SELECT location, date, tx AS max_temperature, normal, tx - normal AS anomaly, years FROM (
  SELECT *, avg(tx) OVER w AS normal, count(*) OVER w AS years FROM ({_VALID_DAYS})
  WINDOW w AS (PARTITION BY location, month(date), day(date))
)
"""

WARMING_TREND_SQL = f"""
WITH y AS (
  SELECT location, CAST(year(date) AS INT) AS year, avg(tx) AS mean
  FROM ({_VALID_DAYS}) GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT location, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(mean, year) AS slope
FROM y GROUP BY 1 HAVING count(*) >= 2
"""

LONGEST_WARM_SPELL_SQL = """
SELECT location, from_date, to_date, duration_in_days, number_of_tropical_days, max_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY duration_in_days DESC, from_date) AS r
  FROM ({runs}) WHERE from_date IS NOT NULL
) WHERE r = 1
"""
