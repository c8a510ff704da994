"""Learned models meet their quality bars on held-out days."""

from __future__ import annotations

import numpy as np
import pandas as pd

from canicule.plans import analytics_jobs as A


def _auc(score, label):
    ranks = pd.Series(score).rank().to_numpy()
    pos = label == 1
    n1, n0 = pos.sum(), len(label) - pos.sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_forecast_beats_persistence(spark, sf001):
    got = A.learned_next_day_max(spark, sf001).toPandas()
    daily = A._daily(spark, sf001).toPandas()
    both = got.merge(daily, on=["location", "date"])
    assert len(both) == len(got) > 0
    assert got.date.min() >= pd.Timestamp("2024-01-01").date()
    model = np.abs(both.predicted - both.actual).mean()
    persistence = np.abs(both.max_temperature - both.actual).mean()
    assert model <= persistence


def test_onset_scores_rank_better_than_the_day_maximum(spark, sf001):
    got = A.learned_heatwave_onset(spark, sf001).toPandas()
    daily = A._daily(spark, sf001).toPandas()
    both = got.merge(daily, on=["location", "date"])
    assert got.probability.between(0, 1).all()
    labels = both.label.to_numpy()
    if 0 < labels.sum() < len(labels):
        assert _auc(both.probability.to_numpy(), labels) >= _auc(both.max_temperature.to_numpy(), labels)


def test_clusters_cover_every_station(spark, sf001):
    got = A.station_clustering(spark, sf001).toPandas()
    daily = A._daily(spark, sf001).toPandas()
    valid = daily[daily.location.notna() & daily.date.notna() & daily.max_temperature.notna()]
    assert set(got.location) == set(valid.location)
    assert got.cluster.between(0, 3).all()
