from itertools import product

import pytest

from tests.helpers import assert_rows_equal, feed, rows, warehouse
from touchline.plans.analytics.teams import metric_correlations
from touchline.plans.models.predictions import impute_team_metric
from touchline.plans.quality import facts, feeds
from touchline.schema import METRIC


def test_cell_profile_covers_every_metric_column(spark):
    raw_df = feed(spark, "event_id,a.b,note\nm,1,x\nm,-inf,\nm,NA,\nm,4, \nm,1d,")
    expected = [
        ("a.b", 1, 3, 1, 1, 1.0, 4.0, 2.5),
        ("note", 3, 0, 2, 0, None, None, None),
    ]
    assert_rows_equal(feeds.cell_profile(raw_df), expected)
    expected_empty = [(slug, 0, 0, 0, 0, None, None, None) for slug in ("a.b", "note")]
    assert_rows_equal(feeds.cell_profile(raw_df.limit(0)), expected_empty)


def test_outliers_skip_constant_metrics_and_infinities(spark):
    values = [(1, 0.0)] * 49 + [(1, 50.0), (1, float("inf"))] + [(2, 0.1)] * 60
    stats = [(n, None, None, metric, value) for n, (metric, value) in enumerate(values)]
    wh = warehouse(spark, metric=[(1, "a", "A"), (2, "b", "B")], team_stat=stats)
    assert_rows_equal(facts.find_outliers(wh), [("wh_team_stat", 49, "a", 50.0, 7.0)])
