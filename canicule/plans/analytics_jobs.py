"""Named analysis jobs over the stored observations and requests.

Each takes a session and the folder holding the tables and returns a lazy
DataFrame.  They share one shape: read the observations (Parquet, pruned to the
columns used), reduce to the daily series, then aggregate or window over
station-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canicule.operators import climate as C
from canicule.operators import learned as L
from canicule.operators import quality as Q
from canicule.operators import requests as RQ
from canicule.operators import stations as S
from canicule.operators.daily import daily_max as daily_from
from canicule.operators.daily import valid_days
from canicule.schema import DEFAULT_CRITERIA
from canicule.sources.storage import stored
from canicule.sources.tables import read_observations, read_wave_requests

# Distance within which two stations count as neighbours, in km.
NEARBY_KM = 50.0


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_from(read_observations(spark, data_dir))


def _stored_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series computed once and stored, for plans that read it repeatedly."""
    return stored(_daily(spark, data_dir))


def _heatwaves(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.heatwaves(_daily(spark, data_dir), DEFAULT_CRITERIA)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.run_summaries(_daily(spark, data_dir), DEFAULT_CRITERIA)


def _hw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.heatwave_days(_daily(spark, data_dir), DEFAULT_CRITERIA)


def yearly_heatwave_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: heatwaves, heatwave days, longest and hottest."""
    return C.yearly_heatwave_stats(_heatwaves(spark, data_dir))


def longest_warm_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest run of warm days."""
    return C.longest_warm_spell(_runs(spark, data_dir))


def hottest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest station-days, ties kept."""
    return C.hottest_days(_stored_daily(spark, data_dir), 10)


def station_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual maximum per station, first day reaching it, warm days and days."""
    return C.station_year_extremes(_daily(spark, data_dir), DEFAULT_CRITERIA.threshold)


def warmest_station_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station or stations with the highest daily maximum of each day."""
    return C.warmest_station_per_day(_daily(spark, data_dir))


def heatwave_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: stations inside a heatwave and their highest maximum."""
    return C.heatwave_calendar(_hw_days(spark, data_dir))


def heatwave_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave and tropical heatwave days per station and month."""
    return C.heatwave_days_per_month(_hw_days(spark, data_dir), DEFAULT_CRITERIA.tropical_threshold)


def warm_spell_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm runs per station and length."""
    return C.warm_spell_length_histogram(_runs(spark, data_dir))


def first_heatwave_onset_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest heatwave start per station and year."""
    return C.first_heatwave_onset_per_year(_heatwaves(spark, data_dir))


def heatwave_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees above the threshold summed over each heatwave."""
    return C.heatwave_intensity(_hw_days(spark, data_dir), DEFAULT_CRITERIA.threshold)


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest daily maximum per station and calendar month."""
    return C.monthly_climatology(_daily(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day against the station's normal for that calendar date."""
    return C.daily_anomalies(_daily(spark, data_dir))


def rolling_7day_mean_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day moving mean of daily maxima."""
    return C.rolling_mean_max(_daily(spark, data_dir), 7)


def percentile_threshold_heatwaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs above each station's own 90th-percentile daily maximum."""
    return C.percentile_threshold_heatwaves(_stored_daily(spark, data_dir))


def threshold_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave counts over a grid of thresholds and minimum durations."""
    return C.threshold_sensitivity_grid(_daily(spark, data_dir))


def tropical_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose minimum stays above 20 degrees, per station and year."""
    return C.tropical_nights(read_observations(spark, data_dir))


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more days with the maximum below freezing."""
    return C.frost_spells(_daily(spark, data_dir))


def network_heat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of reporting stations that were warm."""
    return C.network_heat_days(_daily(spark, data_dir))


def gap_filled_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maxima with gaps of one or two days interpolated."""
    return C.gap_filled_daily_max(_daily(spark, data_dir))


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of each station's annual mean daily maximum."""
    return C.warming_trend(_daily(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-day reading counts and temperature statistics."""
    return Q.daily_summary(read_observations(spark, data_dir))


def hourly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly maxima per station."""
    return Q.hourly_max(read_observations(spark, data_dir))


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations without exact repeats."""
    return Q.dedup_observations(read_observations(spark, data_dir))


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-times reported more than once."""
    return Q.duplicate_reading_keys(read_observations(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered readings whose temperatures disagree."""
    return Q.conflicting_readings(read_observations(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings failing physical consistency checks."""
    return Q.implausible_readings(read_observations(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of days per station and the days missing inside it."""
    return Q.station_coverage(read_observations(spark, data_dir))


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days without readings between reported days."""
    return Q.missing_day_gaps(read_observations(spark, data_dir))


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudden jumps between consecutive readings of a station."""
    return Q.reading_spikes(read_observations(spark, data_dir))


def approx_daily_max_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of each station's daily maxima."""
    return C.approx_quantiles(_daily(spark, data_dir))


def approx_distinct_stations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of reporting stations per month."""
    return Q.approx_stations_per_month(read_observations(spark, data_dir))


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per station."""
    return S.station_registry(read_observations(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose name is spelled in more than one way."""
    obs = read_observations(spark, data_dir)
    return S.station_name_variants(obs, S.station_registry(obs))


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with coordinates, stored once so repeated searches do not rescan."""
    return stored(S.located(station_registry(spark, data_dir)))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's nearest neighbour."""
    return S.nearest_station(_located(spark, data_dir), NEARBY_KM)


def station_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily maxima between stations at most 50 km apart."""
    return S.pair_correlation(_located(spark, data_dir), valid_days(_daily(spark, data_dir)), NEARBY_KM)


def grid_heatwave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave activity on a half-degree grid."""
    return S.grid_heatwave_days(_located(spark, data_dir), _hw_days(spark, data_dir))


def concurrent_heatwave_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping heatwaves of stations at most 50 km apart."""
    pairs = S.pairs_within(_located(spark, data_dir), NEARBY_KM)
    return S.concurrent_heatwave_pairs(pairs, _heatwaves(spark, data_dir))


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwaves of nearby stations joined into regional events across the network."""
    found = stored(_heatwaves(spark, data_dir))
    pairs = S.pairs_within(_located(spark, data_dir), NEARBY_KM)
    return S.regional_heat_events(S.concurrent_heatwave_pairs(pairs, found), found)


def neighbour_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maxima against the median of the stations within 50 km, to find faulty sensors."""
    return S.neighbour_departures(_located(spark, data_dir), valid_days(_daily(spark, data_dir)), NEARBY_KM)


def station_heatwave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per station summing up its heatwaves."""
    daily = _stored_daily(spark, data_dir)
    return C.station_heatwave_summary(daily, C.heatwaves(daily, DEFAULT_CRITERIA))


def batch_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heatwave request answered in one batch."""
    return RQ.batch_heatwaves(_stored_daily(spark, data_dir), read_wave_requests(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and duplicates of each heatwave request."""
    return RQ.request_validation(
        read_wave_requests(spark, data_dir), read_observations(spark, data_dir)
    )


def learned_next_day_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day maximum forecast from the last week, trained on years before 2024."""
    return L.next_day_max_forecast(_stored_daily(spark, data_dir))


def learned_heatwave_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a heatwave starts within three days, trained on years before 2024."""
    daily = _stored_daily(spark, data_dir)
    return L.heatwave_onset_scores(daily, C.heatwaves(daily, DEFAULT_CRITERIA))


def station_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped into climate types by k-means on monthly profiles."""
    return L.station_clusters(_stored_daily(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of each station's name with the span of readings that carry it."""
    return S.station_name_history(read_observations(spark, data_dir))
