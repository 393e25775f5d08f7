"""Data quality jobs: source profiling, join audits and service latency monitoring."""

from pyspark.sql import DataFrame, SparkSession

from orgweave import schemas
from orgweave.operators import profiling
from orgweave.plans.inputs import Inputs
from orgweave.registry import audits, monitoring, unified

JOIN_KEYS = ("siren", "ban_key", "postal_code")


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: Inputs(spark, data_dir).raw(name) for name in schemas.REGISTRIES}


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw string column: null, blank and distinct counts, and the longest and most frequent values."""
    return profiling.profile_columns(_read_raw_tables(spark, data_dir))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unified table's association link coverage by method, and its geocoding coverage."""
    inputs = Inputs(spark, data_dir)
    if inputs.built.unified.exists():
        return audits.coverage(unified.to_weighted_rows(inputs.built.unified.read()))
    return audits.coverage(unified.build_weighted_sites(inputs.registries()))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sites with multiple rows in the unified table, and which input caused the join fan-out."""
    return audits.audit_fan_out(
        unified.build_weighted_sites(Inputs(spark, data_dir).registries())
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit sites and legal units for orphans on both sides, duplicate units, and inconsistent ids and head offices."""
    inputs = Inputs(spark, data_dir)
    return audits.referential_integrity(inputs.sites(), inputs.units())


def address_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address keys with multiple coordinates in the address registry, and how far apart those points are."""
    return audits.address_key_conflicts(Inputs(spark, data_dir).addresses())


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address points over 20 km from the centre of their postal code, such as swapped or zeroed coordinates."""
    return audits.coordinate_outliers(Inputs(spark, data_dir).addresses())


def approx_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of organisations, addresses and postal codes per department and overall."""
    return audits.area_coverage(Inputs(spark, data_dir).sites())


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join key values that account for at least 0.1% of rows, such as blank addresses and large chains."""
    return profiling.heavy_hitters(
        Inputs(spark, data_dir).sites(), JOIN_KEYS, one_in=1_000
    )


def approx_latency_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's daily p95 latency with its service-level target."""
    return monitoring.check_latency_targets(
        Inputs(spark, data_dir).request_log().dropDuplicates(["request_id"])
    )
