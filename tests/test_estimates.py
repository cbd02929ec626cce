"""Tests that approximate aggregations and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import desc

from tests.support import select, collect_sorted_rows
from tillwatch.plans import abuse, orders, reports
from tillwatch.reports.queue import sample_by_band


@pytest.mark.parametrize("data", ["large_dir", "unruly_dir"])
def test_approx_reach_is_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact_query = """
        SELECT ['week_channel', 'week', 'channel', 'total'][grouping(week_start, source) + 1], week_start, source,
            count(DISTINCT user_id), count(DISTINCT nullif(strip(device_id), ''))
        FROM (SELECT *, date_trunc('week', session_ts)::DATE AS week_start,
                  coalesce(lower(strip(channel)), 'unknown') AS source
              FROM shop_sessions WHERE session_ts IS NOT NULL)
        GROUP BY CUBE (week_start, source)"""
    estimates = collect_sorted_rows(abuse.approx_weekly_reach(spark, data_dir))
    for actual, expected in zip(
        estimates, collect_sorted_rows(select(data_dir, exact_query)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("data", ["large_dir", "unruly_dir"])
def test_approx_percentiles_are_observed_values_within_rank_error(
    request, sharded, data
):
    data_dir = request.getfixturevalue(data)
    query = "SELECT top_category, list(net_amount ORDER BY net_amount) FROM value_outliers GROUP BY ALL"
    amounts = dict(collect_sorted_rows(select(data_dir, query)))
    estimates = collect_sorted_rows(orders.approx_value_quantiles(sharded, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, p) for name in sorted(amounts) for p in (25, 50, 75, 95, 99)
    ]
    for category, percentile, count, amount in estimates:
        lower_rank = bisect_left(amounts[category], amount)
        upper_rank = bisect_right(amounts[category], amount)
        assert count == len(amounts[category]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.001) * count + 1
            and upper_rank >= (percentile / 100 - 0.001) * count - 1
        )


def test_audit_sample_is_representative_of_each_risk_band(spark, medium_dir):
    population = select(medium_dir, "FROM order_risk_scores").to_pandas()
    sample = reports.audit_sample(spark, medium_dir).toArrow().to_pandas()
    assert sample.weight.sum() == pytest.approx(len(population))
    assert len(sample.merge(population)) == sample.order_id.nunique() == len(sample)
    for band, stratum in population.groupby("risk_band"):
        sampled = sample[sample.risk_band == band]
        assert len(sampled) == min(200, len(stratum)) and set(sampled.band_orders) == {
            len(stratum)
        }
        for column in ("order_id", "risk_score"):
            cdf_diffs = [
                abs(
                    (sampled[column] <= value).mean()
                    - (stratum[column] <= value).mean()
                )
                for value in sampled[column]
            ]
            assert max(cdf_diffs) < 0.15


def test_audit_sample_depends_on_seed_but_not_row_order(spark):
    scored = spark.range(1000).selectExpr(
        "id AS order_id", "if(id < 3, 'High', 'Low') AS risk_band", "1 AS risk_score"
    )
    sample = collect_sorted_rows(sample_by_band(scored, per_band=10))
    assert len(sample) == 13
    assert (
        collect_sorted_rows(
            sample_by_band(scored.orderBy(desc("order_id")).repartition(3), per_band=10)
        )
        == sample
    )
    assert collect_sorted_rows(sample_by_band(scored, per_band=10, seed=1)) != sample
