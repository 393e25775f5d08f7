"""Tests that the approximate jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from orgweave.plans import quality
from orgweave.registry import audits, monitoring
from tests.helpers import read_table, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_large_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    sites = spark.range(300_000).selectExpr(
        "string(id div 2) AS siren",
        "string(id) AS ban_key",
        "if(id < 200000, '75013', '69001') AS postal_code",
    )
    estimates = collect_sorted_tuples(audits.area_coverage(sites).drop("site_rows"))
    assert estimates[-1] == (
        "all",
        pytest.approx(150_000, rel=0.05),
        pytest.approx(300_000, rel=0.05),
        2,
    )
    assert (
        collect_sorted_tuples(
            audits.area_coverage(sites.union(sites).repartition(5)).drop("site_rows")
        )
        == estimates
    )


def test_latency_targets(spark, data_dir):
    daily_durations = defaultdict(list)
    for request in {
        row["request_id"]: row for row in read_table(data_dir, "api_requests")
    }.values():
        if request["duration_ms"] is not None and not math.isnan(
            request["duration_ms"]
        ):
            daily_durations[request["endpoint"], request["requested_at"].date()].append(
                request["duration_ms"]
            )
    rows = quality.approx_latency_targets(spark, data_dir).collect()
    assert sorted((row.endpoint, row.request_day) for row in rows) == sorted(
        daily_durations
    )
    for row in rows:
        durations = sorted(daily_durations[row.endpoint, row.request_day])
        assert row.requests == len(durations)
        for quantile, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - quantile * row.requests) <= 0.01 * row.requests + 1
                for rank in ranks
            )
        assert row.target_ms == monitoring.LATENCY_TARGETS_MS.get(row.endpoint)
        assert row.target_met == (row.target_ms and row.p95_ms < row.target_ms)
