"""Write-audit-publish release jobs: a new registry replaces the served one only after passing validation.

Each release candidate is built in its own subdirectory. A single commit then promotes all its tables atomically,
so readers never see a failed candidate or a mix of two releases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.plans import build, load, validate
from orgweave.plans.inputs import Inputs
from orgweave.registry.validation import VOLUME_THRESHOLDS, Expectations
from orgweave.warehouse import Warehouse


def release_registry(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    expected: Expectations = Expectations(),
    record_checks: DataFrame | None = None,
) -> DataFrame:
    """Build a release candidate from the landed archives, run full validation, and promote it only if it passes.

    Returns the validation report with a `released` flag and `served_rows`, the row count now visible to readers.
    A retry after an interrupted or failed attempt reuses the raw and clean tables whose archives are unchanged.
    """
    warehouse = Warehouse(spark, output_dir)
    version = warehouse.releases.version() + 1
    candidate = Warehouse(spark, warehouse.candidate_folder(version))
    for phase in build.PHASES[:-1]:
        build.run_phases(candidate, landing_dir, phase)
    return _serve_if_valid(warehouse, version, expected, record_checks)


def _serve_if_valid(
    warehouse: Warehouse,
    version: int,
    expected: Expectations,
    record_checks: DataFrame | None = None,
) -> DataFrame:
    """Validate the candidate this run built for `version`, promote it if it passes, and write the release report."""
    candidate = Warehouse(warehouse.spark, warehouse.candidate_folder(version))
    checks = validate.check_tables(candidate, expected, record_checks)
    failed = candidate.report("validation").note("failed")
    already_released = warehouse.releases.version() == version
    if not failed and not already_released:
        warehouse.releases.publish(checks)
    served_table = Warehouse(warehouse.spark, warehouse.root).unified
    served_row_count = served_table.read().count() if served_table.exists() else 0
    report = checks.withColumns(
        {
            "released": F.lit(not failed),
            "served_rows": F.lit(served_row_count).cast("long"),
        }
    )
    return (
        warehouse.report("release")
        .publish(report, notes=lambda: {"failed": failed})
        .read()
    )


def release_validated_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a release on top of the loaded snapshots in a scratch directory.

    The first attempt uses national volume thresholds and the second disables them. Thresholds don't affect the
    build output, so the second attempt revalidates the first attempt's candidate.
    """
    warehouse = Warehouse(spark)
    load.publish_all(warehouse, Inputs(spark, data_dir).registries())
    version = warehouse.releases.version() + 1
    strict_report = release_registry(spark, data_dir, warehouse.root, Expectations())
    lenient_report = _serve_if_valid(
        warehouse, version, Expectations(dict.fromkeys(VOLUME_THRESHOLDS, 0))
    )
    return strict_report.selectExpr("1 AS attempt", "*").union(
        lenient_report.selectExpr("2 AS attempt", "*")
    )
