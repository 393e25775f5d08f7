"""Latency, health and staleness metrics for the lookup service, computed from its request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.dates import HOUR_SECONDS, time_bucket, utc_day, utc_hour
from orgweave.functions.identifiers import is_postal_code, is_siret
from orgweave.functions.text import is_blank
from orgweave.operators.joins import tiled_join

# Target p95 latency per endpoint, in milliseconds.
LATENCY_TARGETS_MS = {"ping": 5, "siret": 200, "search": 500, "stats": 100}

HOURLY_GROUP_KEYS = ["window_start", "endpoint"]
SLOW_THRESHOLD_MS = 500
STALE_HOURS = 168
STALE_LOOKUP_SCHEMA = "request_id long, update_id long, siret string, change_kind string, changed_at timestamp, requested_at timestamp"

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def check_latency_targets(requests: DataFrame) -> DataFrame:
    """Compute p50 and p95 latency per endpoint and UTC day, and compare p95 with the endpoint's target."""
    targets = F.map_from_arrays(
        F.lit(list(LATENCY_TARGETS_MS)), F.lit(list(LATENCY_TARGETS_MS.values()))
    )
    daily_latency = (
        requests.filter("duration_ms IS NOT NULL AND NOT isnan(duration_ms)")
        .groupBy("endpoint", utc_day("requested_at").alias("request_day"))
        .agg(
            F.count("*").alias("requests"),
            F.percentile_approx("duration_ms", [0.5, 0.95], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return daily_latency.withColumn(
        "target_ms", F.try_element_at(targets, "endpoint")
    ).selectExpr(
        "endpoint",
        "request_day",
        "requests",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p95_ms",
        "target_ms",
        "quantiles[1] < target_ms AS target_met",
    )


def get_request_health_metrics(requests: DataFrame) -> DataFrame:
    """Return 0/1 health counters for each request, to be summed by endpoint and UTC hour."""
    endpoint = F.col("endpoint")
    is_malformed = (
        F.when(endpoint == "siret", ~is_siret("argument"))
        .when(endpoint.isin("stats", "distribution"), ~is_postal_code("argument"))
        .when(endpoint == "search", is_blank("argument"))
    )
    is_slow = (F.col("duration_ms") > SLOW_THRESHOLD_MS) & ~F.isnan("duration_ms")
    conditions = {"requests": F.lit(True), "malformed": is_malformed, "slow": is_slow}
    counters = (
        F.when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    )
    return requests.select(
        "request_id",
        utc_hour("requested_at").alias("window_start"),
        "endpoint",
        *counters,
    )


def aggregate_hourly_health(metrics: DataFrame) -> DataFrame:
    """Sum total, malformed and slow requests by endpoint and hour, from per-request metrics or prior aggregates."""
    return metrics.groupBy(*HOURLY_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("requests", "malformed", "slow"))
    )


def find_stale_lookups(
    lookups: DataFrame, updates: DataFrame, lookback_hours: int = STALE_HOURS
) -> DataFrame:
    """Join each lookup to the updates to its SIRET in the preceding `lookback_hours`, inclusive.

    The join key includes a time bucket, so only events close in time are compared, even for hot keys.
    """
    lookback_seconds = lookback_hours * HOUR_SECONDS
    update_bucket = time_bucket("changed_at", lookback_seconds)
    pairs = tiled_join(
        lookups.withColumn("period", time_bucket("requested_at", lookback_seconds)),
        updates.withColumn(
            "period", F.explode(F.array(update_bucket, update_bucket + 1))
        ),
        ["siret", "period"],
    )
    age_micros = F.unix_micros("requested_at") - F.unix_micros("changed_at")
    return pairs.filter(age_micros.between(0, lookback_seconds * 1_000_000)).select(
        "request_id", "update_id", "siret", "change_kind", "changed_at", "requested_at"
    )
