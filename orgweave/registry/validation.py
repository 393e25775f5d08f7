"""Data quality checks that a registry must pass before it is served. Failures are reported as rows, never raised."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.operators.joins import skew_join
from orgweave.search.answers import MAX_HITS
from orgweave.search.index import SearchIndex
from orgweave.session import create_local_df

# The counts that a build of the full national registries must exceed.
VOLUME_THRESHOLDS = {
    "unified_rows": 1_000_000,
    "postal_codes": 5_000,
    "association_rows": 100_000,
    "located_rows": 5_000_000,
    "stats_rows": 5_000,
    "link_rows": 100_000,
    "search_rows": 1_000_000,
}

# These checks count failures, so they pass if they don't exceed their threshold.
FAILURE_COUNT_CHECKS = ("absent_siret", "known_records")
PROBE_CHECKS = ("search_hits", "area_total", "area_associations", "area_top_activity")


@dataclass(frozen=True)
class Expectations:
    """Threshold overrides by check name, and sample inputs for the probe queries."""

    thresholds: Mapping[str, int] = field(default_factory=dict)
    absent_siret: str = "99999999900000"
    search_word: str = "boulangerie"
    search_dept: str = "69"
    postal_code: str = "75013"

    def __post_init__(self):
        if unknown := set(self.thresholds) - {
            *VOLUME_THRESHOLDS,
            *FAILURE_COUNT_CHECKS,
            *PROBE_CHECKS,
        }:
            raise ValueError(f"no such checks: {sorted(unknown)}")


def known_records(checks: DataFrame, records: DataFrame) -> DataFrame:
    """Evaluate each check on a known site as 'pass' or 'fail'. Field checks on a missing record are 'skipped'."""
    string_columns = {name: F.col(name).cast("string") for name in records.columns}
    comparable_columns = [
        name for name, dtype in records.dtypes if dtype in ("string", "boolean")
    ]
    fields = F.map_from_arrays(
        F.lit(list(string_columns)), F.array(*string_columns.values())
    ).alias("fields")
    check_kind = F.col("check_kind")
    record_exists = F.isnotnull("fields")
    value = F.try_element_at("fields", "field_name")
    passed = (
        F.when(check_kind == "exists", record_exists)
        .when(check_kind == "absent", ~record_exists)
        .when(check_kind == "not_null", value.isNotNull())
        .when(
            check_kind == "equals",
            F.col("field_name").isin(comparable_columns) & (value == F.col("wanted")),
        )
    )
    outcome = (
        F.when(check_kind.isin("not_null", "equals") & ~record_exists, "skipped")
        .when(passed, "pass")
        .otherwise("fail")
    )
    joined = skew_join(checks, records.select("siret", fields), "siret", "left")
    return joined.select("check_id", "siret", "check_kind", outcome.alias("outcome"))


def _compute_metrics(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Compute all metrics in a single pass and return one (check_name, observed) row per metric."""
    totals = rows.agg(
        *(
            F.zeroifnull(metric).cast("long").alias(name)
            for name, metric in metrics.items()
        )
    )
    return totals.unpivot([], list(metrics), "check_name", "observed")


def measure_volumes(
    unified_df: DataFrame, links: DataFrame, stats: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute volume metrics for the output tables."""
    unified_metrics = _compute_metrics(
        unified_df.groupBy("postal_code").agg(
            F.count("*").alias("rows"),
            F.count("id_rna").alias("linked"),
            F.count("latitude").alias("located"),
        ),
        unified_rows=F.sum("rows"),
        postal_codes=F.count("postal_code"),
        association_rows=F.sum("linked"),
        located_rows=F.sum("located"),
    )
    tables_by_check = {
        "stats_rows": stats,
        "link_rows": links,
        "search_rows": documents,
    }
    row_counts = (
        _compute_metrics(df, **{name: F.count("*")})
        for name, df in tables_by_check.items()
    )
    return reduce(DataFrame.union, row_counts, unified_metrics)


def run_probes(
    absent_siret_rows: DataFrame,
    stats: DataFrame,
    index: SearchIndex,
    expectations: Expectations,
) -> DataFrame:
    """Return metrics from sample queries. `absent_siret_rows` has the unified rows of the siret expected not to exist."""
    query = create_local_df(
        stats.sparkSession,
        [(expectations.search_word, expectations.search_dept)],
        "term string, dept string",
    )
    has_prefix = F.col("term").startswith(expectations.search_word)
    matching_sirets = (
        index.postings.holding(index.vocabulary.holding(query).filter(has_prefix))
        .filter(has_prefix)
        .select("siret")
    )
    hits = (
        index.documents.holding(query)
        .filter(F.col("dept") == expectations.search_dept)
        .join(matching_sirets, "siret", "semi")
    )
    metrics = [
        _compute_metrics(hits, search_hits=F.least(F.count("*"), F.lit(MAX_HITS))),
        _compute_metrics(
            stats.filter(F.col("postal_code") == expectations.postal_code),
            area_total=F.max("total_entites"),
            area_associations=F.max("total_associations"),
            area_top_activity=F.max("top_naf_count"),
        ),
        _compute_metrics(absent_siret_rows, absent_siret=F.count("*")),
    ]
    return reduce(DataFrame.union, metrics)


def count_failed_expectations(outcomes: DataFrame) -> DataFrame:
    """Count the failures in the output of `known_records`."""
    return _compute_metrics(
        outcomes, known_records=F.count_if(F.col("outcome") == "fail")
    )


def report(metrics: DataFrame, expectations: Expectations) -> DataFrame:
    """Compare each metric with its threshold and append an 'overall' row with the failure count."""
    thresholds = VOLUME_THRESHOLDS | dict(expectations.thresholds)
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    threshold = F.zeroifnull(F.try_element_at(threshold_map, "check_name")).cast("long")
    passed = (F.col("observed") > threshold) != F.col("check_name").isin(
        *FAILURE_COUNT_CHECKS
    )
    check = F.struct(
        "check_name", "observed", threshold.alias("threshold"), passed.alias("passed")
    )
    overall = "struct('overall' AS check_name, failed AS observed, 0L AS threshold, failed = 0 AS passed)"
    summary = metrics.agg(
        F.collect_list(check).alias("checks"), F.count_if(~passed).alias("failed")
    )
    return summary.select(F.inline(F.concat("checks", F.array(F.expr(overall)))))
