"""Validation jobs: data quality checks on the published tables before they are served."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.plans import load
from orgweave.plans.inputs import Inputs
from orgweave.registry import unified, validation
from orgweave.registry.validation import Expectations
from orgweave.sources import snapshots
from orgweave.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_tables(
    warehouse: Warehouse, expected: Expectations, record_checks: DataFrame | None = None
) -> DataFrame:
    """Write the validation report: table volumes, sample lookups and, given `record_checks`, known records."""
    unified_rows = warehouse.unified.read()
    stats = warehouse.stats.read()
    search_index = warehouse.search_index()
    volumes = validation.measure_volumes(
        unified_rows, warehouse.links.read(), stats, search_index.documents.read()
    )
    absent_siret_rows = warehouse.find("siret", expected.absent_siret)
    observations = volumes.union(
        validation.run_probes(absent_siret_rows, stats, search_index, expected)
    )
    if record_checks is not None:
        records = unified.deduplicate_by_siret(
            warehouse.unified.look_up(record_checks.select("siret"))
        )
        check_results = validation.known_records(record_checks, records)
        observations = observations.union(
            validation.count_failed_expectations(check_results)
        )
    table = warehouse.report("validation")
    metrics = {
        "passed": F.expr("count_if(check_name != 'overall' AND passed)"),
        "failed": F.expr("count_if(check_name != 'overall' AND NOT passed)"),
        "total": F.expr("count_if(check_name != 'overall')"),
    }
    report = table.publish(validation.report(observations, expected), metrics).read()
    if (counts := table.counts())["failed"]:
        log.error(
            "validation failed %d of %d checks, see %s",
            counts["failed"],
            counts["total"],
            table.path,
        )
    return report


def validate_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Expectations = Expectations(),
) -> DataFrame:
    """Run the volume, absence, search, area and known-record checks, and report an overall pass/fail result.

    Validates the tables published in the output directory, loading them first if they are missing.
    """
    warehouse = Warehouse(spark, output_dir)
    if not (
        warehouse.unified.exists()
        and warehouse.stats.exists()
        and warehouse.has_search()
    ):
        load.publish_all(warehouse, Inputs(spark, data_dir).registries())
    return check_tables(
        warehouse, expected, snapshots.read_optional(spark, data_dir, "record_checks")
    )


def check_known_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check operator-defined expectations for known sites: presence, absence, populated columns and values."""
    checks = snapshots.read(spark, data_dir, "record_checks")
    records = Inputs(spark, data_dir).records(needed=checks)
    return validation.known_records(checks, records)
