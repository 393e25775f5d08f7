"""Jobs that compute summary statistics for areas, organisations and addresses."""

from pyspark.sql import DataFrame, SparkSession

from orgweave.plans.inputs import Inputs
from orgweave.registry import statistics


def postal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of companies, associations and closed sites per postal code."""
    return statistics.compute_postal_percentages(
        statistics.postal_stats(Inputs(spark, data_dir).activity_totals())
    )


def postal_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank activities within each postal code."""
    return statistics.rank_activities(Inputs(spark, data_dir).activity_totals())


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sites to postal code, department and national level, with organisation counts and top activities."""
    return statistics.area_rollup(
        Inputs(spark, data_dir).records(statistics.AREA_COLUMNS)
    )


def legal_unit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sites by legal unit: size, geographic spread, head office, main activity and association status."""
    return statistics.roll_up_by_unit(
        Inputs(spark, data_dir).records(statistics.UNIT_COLUMNS)
    )


def shared_address_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses where ten or more organisations are registered, such as mailbox services."""
    return statistics.find_address_hubs(Inputs(spark, data_dir).sites())
