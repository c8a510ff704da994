"""Station metadata and geography: registry, name spellings, neighbours.

Station attributes repeat on every reading; the registry reduces them with
counting aggregates (most frequent value, ties to the smallest) instead of
collecting values per station.

Neighbour searches never compare all pairs.  Stations are bucketed on a
latitude-longitude grid and joined with the stations of neighbouring cells
only (an equi-join on the cell key after exploding each station to the cells
around it).  Cell sizes come from the distance bound itself, so the candidate
set is exact: no pair within the bound is missed.
"""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.functions.geo import EARTH_RADIUS_KM, haversine_km
from canicule.functions.shipping import ship_by_value
from canicule.operators.components import connected_components
from canicule.sources.storage import stored

ship_by_value(__name__)


def _nfc_series(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s) if s is not None else None)


def _nfc_casefold_series(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: unicodedata.normalize("NFC", s).casefold() if s is not None else None
    )


def nfc(names: Column) -> Column:
    """Unicode NFC form of each name (null stays null), as an Arrow-batched UDF."""
    return F.pandas_udf(_nfc_series, "string")(names)


def nfc_casefold(names: Column) -> Column:
    """NFC form, then Python's full case folding (null stays null)."""
    return F.pandas_udf(_nfc_casefold_series, "string")(names)


def _most_frequent(counted: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per ``key``, the non-null ``value`` with the most ``rows``; ties to the smallest."""
    counts = (
        counted.where(value.isNotNull())
        .groupBy(key, value.alias(name))
        .agg(F.sum("rows").alias("_n"))
    )
    rank = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(name).asc())
    return (
        counts.withColumn("_r", F.row_number().over(rank))
        .where(F.col("_r") == 1)
        .select(key, name)
    )


def attribute_counts(observations: DataFrame) -> DataFrame:
    """Every combination of a station's attributes with its readings, stored.

    The one pass over the readings that the registry needs: attributes repeat on every
    reading, so what is left has a few rows per station.
    """
    return stored(
        observations.where(F.col("LOCATION").isNotNull() & (F.col("LOCATION") != ""))
        .groupBy(F.col("LOCATION").alias("location"), "NAME", "LATITUDE", "LONGITUDE", "ALTITUDE")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("DTG").alias("first_reading"),
            F.max("DTG").alias("last_reading"),
        )
    )


def station_registry(observations: DataFrame) -> DataFrame:
    """One clean record per station code (null and empty codes left out).

    ``name`` is the most frequent NFC-normalised name; the coordinates are each
    the most frequent value; ``name_variants`` counts names as stored.  Names
    are normalised after a (station, name) count, so the Python step sees each
    distinct spelling once per task, not every reading.
    """
    counted = attribute_counts(observations)
    names = counted.where(F.col("NAME").isNotNull()).groupBy("location", "NAME").agg(F.sum("rows").alias("rows"))
    name = _most_frequent(names.select("location", nfc(F.col("NAME")).alias("_nfc"), "rows"), "location", F.col("_nfc"), "name")
    base = counted.groupBy("location").agg(
        F.sum("rows").alias("readings"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.count_distinct("NAME").alias("name_variants"),
    )
    coords = [
        _most_frequent(counted, "location", F.col(c), c.lower())
        for c in ("LATITUDE", "LONGITUDE", "ALTITUDE")
    ]
    out = base.join(name, "location", "left")
    for c in coords:
        out = out.join(c, "location", "left")
    return out.select(
        "location",
        "name",
        "latitude",
        "longitude",
        "altitude",
        "readings",
        "first_reading",
        "last_reading",
        "name_variants",
    )


def station_name_variants(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Stations with more than one stored spelling: each spelling, its rows, folded form.

    ``same_as_main`` is true when the spelling equals the registry name after
    NFC normalisation and case folding.
    """
    counts = (
        observations.where(F.col("LOCATION").isNotNull() & F.col("NAME").isNotNull())
        .groupBy(F.col("LOCATION").alias("location"), F.col("NAME").alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    several = counts.groupBy("location").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    main = registry.select("location", nfc_casefold(F.col("name")).alias("_main"))
    return (
        counts.join(several.select("location"), "location", "left_semi")
        .withColumn("folded", nfc_casefold(F.col("name")))
        .join(main, "location", "left")
        .select(
            "location",
            "name",
            "rows",
            "folded",
            F.coalesce(F.col("folded") == F.col("_main"), F.lit(False)).alias("same_as_main"),
        )
    )


def located(registry: DataFrame) -> DataFrame:
    """Registry stations with both coordinates."""
    return registry.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "location", "latitude", "longitude"
    )


def _lat_cell(radius_km: float) -> float:
    """Height in degrees of a latitude band that ``radius_km`` cannot cross."""
    return min(180.0, math.degrees(radius_km / EARTH_RADIUS_KM) * 1.0001)


def _lon_cells(band: Column, radius_km: float) -> Column:
    """How many longitude cells latitude band ``band`` has.

    Each cell is at least as wide as the longitude span of any two points within
    ``radius_km``, one in the band and one in it or next to it.  For points at
    |latitude| <= lat_max, a great-circle distance d implies
    cos(lat_max) * sin(dlon / 2) <= sin(d / 2R).  Only bands near a pole get few cells.
    """
    height = _lat_cell(radius_km)
    lat_max = F.least(F.lit(90.0), F.greatest(F.abs(band * height), F.abs((band + 1) * height)) + height)
    c, s = F.cos(F.radians(lat_max)), math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    width = F.when(c > s, F.degrees(2 * F.asin(s / c))).otherwise(360.0)
    return F.greatest(F.lit(1), F.floor(360.0 / width))


def _lon_cell(longitude: Column, cells: Column) -> Column:
    """The cell, of ``cells`` around the globe, that holds a longitude."""
    return F.pmod(F.floor((longitude + 180.0) / (360.0 / cells)), cells)


def _cells(stations: DataFrame, radius_km: float) -> DataFrame:
    """Stations with grid cell indices ``_i`` (latitude) and ``_j`` (longitude).

    Every point within ``radius_km`` of a station lies in the station's band or a
    neighbouring one, and there in the cell of the station's longitude or one beside it.
    """
    return stations.withColumn("_i", F.floor(F.col("latitude") / _lat_cell(radius_km))).withColumn(
        "_j", _lon_cell(F.col("longitude"), _lon_cells(F.col("_i"), radius_km))
    )


def _around(stations: DataFrame, radius_km: float) -> DataFrame:
    """Stations once per cell of their 3 x 3 block, with that cell's indices ``_i`` and ``_j``.

    So the cell of any point within ``radius_km`` of a station is among the station's.
    """
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (
        stations.withColumn("_di", F.explode(offsets))
        .withColumn("_dj", F.explode(offsets))
        .withColumn("_i", F.floor(F.col("latitude") / _lat_cell(radius_km)) + F.col("_di"))
        .withColumn("_n", _lon_cells(F.col("_i"), radius_km))
        .withColumn("_j", F.pmod(_lon_cell(F.col("longitude"), F.col("_n")) + F.col("_dj"), F.col("_n")))
        .dropDuplicates(["location", "_i", "_j"])
        .drop("_di", "_dj", "_n")
    )


def _block_pairs(probes: DataFrame, candidates: DataFrame, radius_km: float) -> DataFrame:
    """Every (probe, candidate) pair of different stations in neighbouring cells.

    Returns ``location_a`` (probe), ``location_b`` (candidate) and
    ``distance_km``; all pairs within ``radius_km`` are among them.
    """
    build = _cells(candidates, radius_km)
    probe = _around(probes, radius_km).select(
        F.col("location").alias("location_a"),
        F.col("latitude").alias("_lat_a"),
        F.col("longitude").alias("_lon_a"),
        "_i",
        "_j",
    )
    build = build.select(
        F.col("location").alias("location_b"),
        F.col("latitude").alias("_lat_b"),
        F.col("longitude").alias("_lon_b"),
        "_i",
        "_j",
    )
    dist = haversine_km(F.col("_lat_a"), F.col("_lon_a"), F.col("_lat_b"), F.col("_lon_b"))
    return (
        probe.join(build, ["_i", "_j"])
        .where(F.col("location_a") != F.col("location_b"))
        .select("location_a", "location_b", dist.alias("distance_km"))
    )


def pairs_around(stations: DataFrame, radius_km: float) -> DataFrame:
    """Every station with every other at most ``radius_km`` away, with the distance.

    Each station is joined with the stations of its 3 x 3 block of cells, which are
    sized per latitude band, so that each pair lies in the same or adjacent cells.
    """
    return _block_pairs(stations, stations, radius_km).where(F.col("distance_km") <= radius_km)


def pairs_within(stations: DataFrame, radius_km: float) -> DataFrame:
    """Station pairs (a < b by code) at most ``radius_km`` apart, with the distance."""
    return pairs_around(stations, radius_km).where(F.col("location_a") < F.col("location_b"))


def _start_radius(
    positions: DataFrame, base_km: float, max_per_cell: int, levels: int = 24
) -> float:
    """The largest radius ``base_km / 2**k`` whose grid holds at most ``max_per_cell``
    positions in any cell; all levels are counted in one job."""
    radii = [base_km / 2**k for k in range(levels)]
    per_level = None
    for k, r in enumerate(radii):
        counts = (
            _cells(positions, r).groupBy("_i", "_j")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.max("n").alias("n"))
            .withColumn("k", F.lit(k))
        )
        per_level = counts if per_level is None else per_level.unionByName(counts)
    fits = [row.k for row in per_level.where(F.col("n") <= max_per_cell).collect()]
    return radii[min(fits)] if fits else radii[-1]


def nearest_station(
    stations: DataFrame, start_radius_km: float = 50.0, max_per_cell: int = 256
) -> DataFrame:
    """Every station's nearest other station (ties to the smallest code).

    Stations sharing exact coordinates are answered by aggregates: the nearest
    is the smallest other code of the group, at distance 0.  The other
    stations search a grid whose first radius is chosen so that no cell holds
    more than ``max_per_cell`` distinct positions; for each still unresolved
    station the radius then doubles.  A neighbour found within radius r is the
    true nearest, since every position within r was a candidate, and each
    position is represented by its smallest code, which is the one a tie picks.
    No step compares all pairs of a group.
    """
    spark = stations.sparkSession
    if stations.count() < 2:
        return spark.createDataFrame([], "location string, nearest string, distance_km double")
    coords = ["latitude", "longitude"]
    groups = stored(
        stations.groupBy(*coords).agg(
            F.count(F.lit(1)).alias("_n"), F.min("location").alias("_first")
        )
    )
    shared = stations.join(groups.where(F.col("_n") >= 2), coords)
    second = (
        shared.where(F.col("location") > F.col("_first"))
        .groupBy(*coords)
        .agg(F.min("location").alias("_second"))
    )
    colocated = shared.join(second, coords).select(
        "location",
        F.when(F.col("location") == F.col("_first"), F.col("_second"))
        .otherwise(F.col("_first"))
        .alias("nearest"),
        F.lit(0.0).alias("distance_km"),
    )
    positions = groups.select(F.col("_first").alias("location"), *coords)
    pending = stored(
        stations.join(groups.where(F.col("_n") == 1).select(*coords), coords, "left_semi")
    )
    radius = _start_radius(positions, start_radius_km, max_per_cell)
    found = [colocated]
    while pending.count() > 0:
        pairs = _block_pairs(pending, positions, radius).where(
            F.col("distance_km") <= radius
        )
        best = stored(
            pairs.groupBy(F.col("location_a").alias("location"))
            .agg(F.min(F.struct("distance_km", "location_b")).alias("b"))
            .select(
                "location",
                F.col("b.location_b").alias("nearest"),
                F.col("b.distance_km").alias("distance_km"),
            )
        )
        found.append(best)
        pending = stored(pending.join(best.select("location"), "location", "left_anti"))
        if radius >= math.pi * EARTH_RADIUS_KM:
            break
        radius *= 2.0
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


# Stations per block of the correlation; two blocks and their series are one group.
BLOCK_STATIONS = 512
# Days of the series that are multiplied at a time.
SLAB_DAYS = 4096


def _series(days: DataFrame, *keys: str) -> DataFrame:
    """``days`` as arrays ``day`` (days since 1970) and ``t`` per station and other ``keys``."""
    listed = F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col("max_temperature").alias("t")))
    return days.groupBy("location", *keys).agg(listed.alias("_s")).select(
        "location", *keys, F.col("_s.day").alias("day"), F.col("_s.t").alias("t")
    )


def _dense(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The series of ``table`` as a matrix of stations by days, NaN where missing, and its days."""
    day, t = table["day"].combine_chunks(), table["t"].combine_chunks()
    days, column = np.unique(day.flatten().to_numpy(), return_inverse=True)
    values = np.full((len(table), len(days)), np.nan)
    values[np.repeat(np.arange(len(table)), day.value_lengths().to_numpy()), column] = t.flatten().to_numpy()
    return values, days


def _correlations(x: np.ndarray, y: np.ndarray, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of rows ``p`` of ``x`` with rows ``q`` of ``y``; NaN values are
    missing.  The correlation is masked where either row is constant on the common days."""

    def centred(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known = ~np.isnan(rows)
        finite = np.where(np.isfinite(rows), rows, 0.0)
        mean = finite.sum(axis=1) / np.maximum(known.sum(axis=1), 1)
        finite = np.where(np.isfinite(rows), finite - mean[:, None], 0.0)
        return known, finite, np.isinf(rows).any(axis=1)

    (known_x, u, odd_x), (known_y, v, odd_y) = centred(x), centred(y)
    n, su, sv, suu, svv, suv = (np.zeros((len(x), len(y))) for _ in range(6))
    for start in range(0, x.shape[1], SLAB_DAYS):
        slab = slice(start, start + SLAB_DAYS)
        a, b = u[:, slab], v[:, slab].T
        has_a, has_b = known_x[:, slab].astype(float), known_y[:, slab].T.astype(float)
        for total, left, right in (
            (n, has_a, has_b), (su, a, has_b), (sv, has_a, b), (suu, a * a, has_b), (svv, has_a, b * b), (suv, a, b)
        ):
            total += left @ right
    n, su, sv, suu, svv, suv = (total[p, q] for total in (n, su, sv, suu, svv, suv))
    common = np.rint(n).astype(np.int64)
    with np.errstate(all="ignore"):
        var_u, var_v = suu / n - (su / n) ** 2, svv / n - (sv / n) ** 2
        found = np.ma.array((suv / n - su / n * (sv / n)) / np.sqrt(var_u * var_v), mask=np.zeros(len(n), bool))
        # Where little variance is left of large values, the sums do not tell it exactly.
        size_u, size_v = np.abs(u).max(axis=1, initial=0.0) ** 2, np.abs(v).max(axis=1, initial=0.0) ** 2
        sure = (var_u > 1e-4 * size_u[p]) & (var_v > 1e-4 * size_v[q]) & ~odd_x[p] & ~odd_y[q]
        for k in np.flatnonzero(~sure & (common > 0)):
            both = known_x[p[k]] & known_y[q[k]]
            a, b = x[p[k], both], y[q[k], both]
            if (a == a[0]).all() and np.isfinite(a[0]) or (b == b[0]).all() and np.isfinite(b[0]):
                found[k] = np.ma.masked
            else:
                a, b = a - a.mean(), b - b.mean()
                found[k] = (a * b).mean() / np.sqrt((a * a).mean() * (b * b).mean())
    return common, found


def pair_correlation(
    stations: DataFrame, days: DataFrame, radius_km: float, min_common_days: int = 20
) -> DataFrame:
    """Pearson correlation of daily maxima over common dates, for stations at most ``radius_km`` apart.

    ``stations`` has coordinates (:func:`located`), ``days`` valid station-days.  One row per pair
    (a < b by code) with at least ``min_common_days``; a series that is constant on the common
    days gives null.

    The stations of a grid cell are cut into blocks, and two blocks meet with their whole
    series.  So a series is sent once per block nearby, not once per station nearby.
    """
    cells = _cells(stations, radius_km)
    parts = cells.groupBy("_i", "_j").agg(F.ceil(F.count(F.lit(1)) / BLOCK_STATIONS).alias("_parts"))
    part = F.pmod(F.xxhash64("location"), F.col("_parts"))
    blocks = stored(cells.join(parts, ["_i", "_j"]).withColumn("block", F.concat_ws(" ", "_i", "_j", part)))
    names = blocks.select("location", "block")

    pairs = pairs_within(stations, radius_km)
    for side in "ab":
        pairs = pairs.join(names.toDF(f"location_{side}", f"block_{side}"), f"location_{side}")
    in_order = F.col("block_a") <= F.col("block_b")
    pairs = pairs.select(
        F.least("block_a", "block_b").alias("low"),
        F.greatest("block_a", "block_b").alias("high"),
        F.when(in_order, F.col("location_a")).otherwise(F.col("location_b")).alias("p"),
        F.when(in_order, F.col("location_b")).otherwise(F.col("location_a")).alias("q"),
        "distance_km",
    )
    near = _around(blocks.drop("_i", "_j"), radius_km).select(F.col("block").alias("_from"), "_i", "_j").distinct()
    meetings = (
        near.join(blocks.select("_i", "_j", "block").distinct(), ["_i", "_j"])
        .select(F.least("_from", "block").alias("low"), F.greatest("_from", "block").alias("high"))
        .distinct()
        .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    )
    series = _series(days).join(names, "location").join(meetings, "block")

    def correlate(pairs: pa.Table, series: pa.Table) -> pa.Table:
        p, q = pairs["p"], pairs["q"]
        result = [p, q, pairs["distance_km"]]
        rows = {name: i for i, name in enumerate(series["location"].to_pylist())}
        at_p, at_q = (np.array([rows.get(name, -1) for name in side.to_pylist()], np.int64) for side in (p, q))
        with_days = (at_p >= 0) & (at_q >= 0)
        if not with_days.any():
            return pa.table([*(c.slice(0, 0) for c in result), pa.array([], pa.int64()), pa.array([], pa.float64())], names=columns)
        values, _ = _dense(series)
        left, at_p = np.unique(at_p[with_days], return_inverse=True)
        right, at_q = np.unique(at_q[with_days], return_inverse=True)
        common, found = _correlations(values[left], values[right], at_p, at_q)
        kept = pa.array(with_days)
        return pa.table(
            [*(c.filter(kept) for c in result), pa.array(common), pa.array(found.data, mask=np.ma.getmaskarray(found))],
            names=columns,
        )

    columns = ["p", "q", "distance_km", "common_days", "correlation"]
    return (
        pairs.groupBy("low", "high")
        .cogroup(series.groupBy("low", "high"))
        .applyInArrow(correlate, "p string, q string, distance_km double, common_days bigint, correlation double")
        .where(F.col("common_days") >= min_common_days)
        .select(F.least("p", "q").alias("location_a"), F.greatest("p", "q").alias("location_b"), *columns[2:])
    )


def grid_cell(latitude: Column, longitude: Column, size: float = 0.5) -> tuple[Column, Column]:
    """The south-west corner of the ``size``-degree cell holding a point."""
    return (F.floor(latitude / size) * size).alias("cell_lat"), (
        F.floor(longitude / size) * size
    ).alias("cell_lon")


def grid_heatwave_days(stations: DataFrame, hw_days: DataFrame, size: float = 0.5) -> DataFrame:
    """Heatwave activity per grid cell: stations, station-days and distinct dates covered."""
    cells = stations.select("location", *grid_cell(F.col("latitude"), F.col("longitude"), size))
    per_station = hw_days.where(F.col("date").isNotNull()).select("location", "date")
    joined = per_station.join(cells, "location")
    activity = joined.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("station_days"), F.count_distinct("date").alias("dates")
    )
    counts = cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("stations"))
    return counts.join(activity, ["cell_lat", "cell_lon"], "left").select(
        "cell_lat",
        "cell_lon",
        "stations",
        F.coalesce("station_days", F.lit(0)).cast("bigint").alias("station_days"),
        F.coalesce("dates", F.lit(0)).cast("bigint").alias("dates"),
    )


# Days per time bucket of the overlap join; most heatwaves lie in one or two.
OVERLAP_BUCKET_DAYS = 32


def _bucket(date: str) -> Column:
    return F.floor(F.unix_date(F.col(date)) / OVERLAP_BUCKET_DAYS)


def concurrent_heatwave_pairs(pairs: DataFrame, heatwaves: DataFrame) -> DataFrame:
    """Heatwaves of nearby stations (pairs from :func:`pairs_within`) that share dates.

    Each heatwave stands in every time bucket it touches, and those of two stations meet
    per bucket, so heatwaves of different seasons never do.  A pair counts in the bucket
    where its overlap starts, which both touch.
    """
    hw = (
        heatwaves.where(F.col("from_date").isNotNull())
        .select("location", "from_date", "to_date")
        .withColumn("_bucket", F.explode(F.sequence(_bucket("from_date"), _bucket("to_date"))))
    )
    a = hw.select(
        F.col("location").alias("location_a"),
        F.col("from_date").alias("from_date_a"),
        F.col("to_date").alias("_to_a"),
        "_bucket",
    )
    b = hw.select(
        F.col("location").alias("location_b"),
        F.col("from_date").alias("from_date_b"),
        F.col("to_date").alias("_to_b"),
        "_bucket",
    )
    start = F.greatest("from_date_a", "from_date_b")
    end = F.least("_to_a", "_to_b")
    first_bucket = F.greatest(_bucket("from_date_a"), _bucket("from_date_b"))
    return (
        pairs.join(a, "location_a")
        .join(b, ["location_b", "_bucket"])
        .where((start <= end) & (F.col("_bucket") == first_bucket))
        .select(
            "location_a",
            "from_date_a",
            "location_b",
            "from_date_b",
            (F.datediff(end, start) + 1).alias("overlap_days"),
            "distance_km",
        )
    )


def regional_heat_events(links: DataFrame, heatwaves: DataFrame) -> DataFrame:
    """Heatwaves joined into events by ``links`` (:func:`concurrent_heatwave_pairs`).

    An event holds all heatwaves connected by links, through however many others; one
    without links is an event alone.  Events are named by station and first day of their
    earliest heatwave, ties by the smallest station code.  Returns first_location,
    from_date, to_date, heatwaves, stations, station_days and max_temperature.
    """
    own = F.struct("from_date", "location")
    edges = links.select(
        F.struct(F.col("from_date_a").alias("from_date"), F.col("location_a").alias("location")).alias("u"),
        F.struct(F.col("from_date_b").alias("from_date"), F.col("location_b").alias("location")).alias("v"),
    )
    event = connected_components(edges).select(
        F.col("node.from_date").alias("from_date"), F.col("node.location").alias("location"), "component"
    )
    return (
        heatwaves.join(event, ["location", "from_date"], "left")
        .groupBy(F.coalesce("component", own).alias("event"))
        .agg(
            F.max("to_date").alias("to_date"),
            F.count(F.lit(1)).alias("heatwaves"),
            F.greatest(F.count_distinct("location"), F.lit(1)).cast("bigint").alias("stations"),
            F.sum("duration_in_days").alias("station_days"),
            F.max("max_temperature").alias("max_temperature"),
        )
        .select(
            F.col("event.location").alias("first_location"),
            F.col("event.from_date").alias("from_date"),
            "to_date",
            "heatwaves",
            "stations",
            "station_days",
            "max_temperature",
        )
    )


# Days of a neighbourhood that are compared in one group.
SPAN_DAYS = 32


def neighbour_departures(
    stations: DataFrame, days: DataFrame, radius_km: float, min_neighbours: int = 3
) -> DataFrame:
    """Each station-day's maximum against the median of its neighbours' on that date.

    ``stations`` has coordinates (:func:`located`), ``days`` valid station-days.  Neighbours
    are the other stations within ``radius_km`` that have the date; station-days with fewer
    than ``min_neighbours`` have no row.

    Every station sends its days to the grid cells around it, a month or so at a time, so they
    are sent nine times however many neighbours there are.  Stations at one place share
    their surroundings, which are sorted once per place, the station itself included.
    Without one copy of a value x, the i-th smallest of a list is its i-th where that is
    below x, else its next.  That gives every station its exact median.
    """
    home = _cells(stations, radius_km).select("location", "_i", "_j", F.lit(True).alias("home"))
    around = (
        _around(stations, radius_km)
        .join(home.select("_i", "_j").distinct(), ["_i", "_j"])
        .join(home, ["location", "_i", "_j"], "left")
        .withColumn("home", F.coalesce("home", F.lit(False)))
    )
    spans = _series(days.withColumn("span", F.floor(F.unix_date("date") / SPAN_DAYS)), "span")

    def medians(table: pa.Table) -> pa.Table:
        values, dates = _dense(table)
        values = np.ascontiguousarray(values.T)
        place = np.radians(np.column_stack([table["latitude"].to_numpy(), table["longitude"].to_numpy()]))
        at_home = np.flatnonzero(table["home"].to_numpy())
        places, of_place = np.unique(place[at_home], axis=0, return_inverse=True)
        ends = np.cumsum(np.bincount(of_place, minlength=len(places)))
        by_place = np.split(at_home[np.argsort(of_place, kind="stable")], ends)[: len(places)]
        found = []
        for (lat, lon), own in zip(places, by_place, strict=True):
            h = np.sin((place[:, 0] - lat) / 2) ** 2 + np.cos(lat) * np.cos(place[:, 0]) * np.sin((place[:, 1] - lon) / 2) ** 2
            near = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h))) <= radius_km
            ranked = np.sort(values[:, near], axis=1)  # missing values come last
            count = (~np.isnan(ranked)).sum(axis=1)
            day, station = np.nonzero(~np.isnan(values[:, own]) & (count > min_neighbours)[:, None])
            x, total = values[day, own[station]], count[day]

            def without_own(rank: np.ndarray, day=day, x=x, ranked=ranked) -> np.ndarray:
                value = ranked[day, rank]
                return np.where(value < x, value, ranked[day, np.minimum(rank + 1, ranked.shape[1] - 1)])

            # The middle two of the total - 1 neighbours (the same one where their number is odd).
            median = (without_own(np.maximum(total - 2, 0) // 2) + without_own((total - 1) // 2)) / 2
            found.append((own[station], dates[day], x, total - 1, median))
        if not found:
            found = [(np.array([], np.int64), np.array([], np.int32), *(np.array([]) for _ in range(3)))]
        station, date, x, neighbours, median = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.table(
            [table["location"].take(pa.array(station)), pa.array(date.astype(np.int32)).cast(pa.date32()), pa.array(x),
             pa.array(neighbours.astype(np.int64)), pa.array(median)],
            names=["location", "date", "max_temperature", "neighbours", "neighbour_median"],
        )

    return (
        spans.join(around, "location")
        .groupBy("_i", "_j", "span")
        .applyInArrow(medians, "location string, date date, max_temperature double, neighbours bigint, neighbour_median double")
        .withColumn("departure", F.round(F.col("max_temperature") - F.col("neighbour_median"), 3))
    )


# Registry and neighbour queries as SQL over an ``observations`` view (all pairs:
# only for checking results on small tables).
STATION_REGISTRY_SQL = """
WITH obs AS (SELECT * FROM observations WHERE LOCATION IS NOT NULL AND LOCATION <> ''),
names AS (
  SELECT LOCATION, nfc_normalize(NAME) AS name, count(*) AS n FROM obs WHERE NAME IS NOT NULL GROUP BY 1, 2
), name AS (
  SELECT LOCATION, arg_max(name, (n, -rank)) AS name FROM (
    SELECT *, dense_rank() OVER (PARTITION BY LOCATION ORDER BY name) AS rank FROM names) GROUP BY 1
), lat AS (SELECT LOCATION, arg_max(v, (n, -v)) AS latitude FROM (
    SELECT LOCATION, LATITUDE AS v, count(*) AS n FROM obs WHERE LATITUDE IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), lon AS (SELECT LOCATION, arg_max(v, (n, -v)) AS longitude FROM (
    SELECT LOCATION, LONGITUDE AS v, count(*) AS n FROM obs WHERE LONGITUDE IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), alt AS (SELECT LOCATION, arg_max(v, (n, -v)) AS altitude FROM (
    SELECT LOCATION, ALTITUDE AS v, count(*) AS n FROM obs WHERE ALTITUDE IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), base AS (
  SELECT LOCATION, count(*) AS readings, min(DTG) AS first_reading, max(DTG) AS last_reading,
         count(DISTINCT NAME) AS name_variants FROM obs GROUP BY 1
)
SELECT base.LOCATION AS location, name.name, lat.latitude, lon.longitude, alt.altitude, readings,
       first_reading, last_reading, name_variants
FROM base LEFT JOIN name USING (LOCATION) LEFT JOIN lat USING (LOCATION)
  LEFT JOIN lon USING (LOCATION) LEFT JOIN alt USING (LOCATION)
"""

NEAREST_STATION_SQL = """
WITH s AS (SELECT location, latitude, longitude FROM ({registry})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (
  SELECT a.location, b.location AS nearest,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM s a JOIN s b ON a.location <> b.location
)
SELECT location, arg_min(nearest, (distance_km, nearest)) AS nearest, min(distance_km) AS distance_km
FROM p GROUP BY 1
"""


# Departures from the neighbours' median as SQL over an ``observations`` view.
NEIGHBOUR_DEPARTURES_SQL = """
WITH s AS (SELECT location, latitude, longitude FROM ({registry})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT a.location, b.location AS other FROM s a JOIN s b ON a.location <> b.location
  WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= {radius_km}
), days AS (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS t FROM observations
  WHERE LOCATION IS NOT NULL AND DTG IS NOT NULL GROUP BY 1, 2
  HAVING max(TX_DRYB_10) IS NOT NULL AND NOT isnan(max(TX_DRYB_10))
)
SELECT mine.location, mine.date, mine.t AS max_temperature, count(*) AS neighbours,
       median(others.t) AS neighbour_median, round(mine.t - median(others.t), 3) AS departure
FROM days mine JOIN near USING (location) JOIN days others ON others.location = near.other AND others.date = mine.date
GROUP BY 1, 2, 3 HAVING count(*) >= {least}
"""


def station_name_history(observations: DataFrame) -> DataFrame:
    """Each stored spelling of each station's name with its first and last reading.

    One row per (LOCATION, NAME) with both non-null: location, name, rows,
    first_reading and last_reading (smallest and largest non-null DTG), and
    ``spelling`` (1 for the spelling seen first, 2 for the next, …; ties in
    first reading go to the smaller name).  A rename shows as spellings whose
    reading spans follow each other.
    """
    per_name = (
        observations.where(F.col("LOCATION").isNotNull() & F.col("NAME").isNotNull())
        .groupBy(F.col("LOCATION").alias("location"), F.col("NAME").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("DTG").alias("first_reading"),
            F.max("DTG").alias("last_reading"),
        )
    )
    order = Window.partitionBy("location").orderBy(
        F.col("first_reading").asc_nulls_last(), F.col("name")
    )
    return per_name.withColumn("spelling", F.row_number().over(order).cast("int"))


# Name history as SQL over an ``observations`` view.
STATION_NAME_HISTORY_SQL = """
SELECT location, name, rows, first_reading, last_reading,
       CAST(row_number() OVER (PARTITION BY location ORDER BY first_reading ASC NULLS LAST, name) AS INT)
         AS spelling
FROM (
  SELECT LOCATION AS location, NAME AS name, count(*) AS rows, min(DTG) AS first_reading,
         max(DTG) AS last_reading
  FROM observations WHERE LOCATION IS NOT NULL AND NAME IS NOT NULL GROUP BY 1, 2
)
"""
