"""Jobs that verify landed archives and extract them into raw tables."""

import logging
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orgweave import schemas
from orgweave.session import create_local_df, run_concurrently
from orgweave.sources import landing, snapshots
from orgweave.sources.exports import Exports
from orgweave.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_COUNTS = ["archives", "rows_read", "rows_overlong", "rows_no_coordinates"]
EMPTY_DELIVERY = {"archives": 0, "source": ""}


def verify_landing_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify each archive's presence, size and checksum, and record checksums seen for the first time.

    Checksums recorded by earlier runs in the same output directory are treated like those in the manifest.
    """
    warehouse = Warehouse(spark, output_dir)
    manifest = snapshots.read(spark, landing_dir, "landing_manifest")
    manifest_table = warehouse.table("landing_manifest")
    report = warehouse.report("landing")
    if manifest_table.exists():
        manifest = landing.with_digests(
            manifest, manifest_table.read().withColumnRenamed("recorded_md5", "md5")
        )
    verification = report.publish(
        landing.verify(landing.read_archives(spark, landing_dir), manifest),
        {"failed": F.expr("count_if(NOT usable AND status != 'unlisted')")},
    ).read()
    manifest_table.publish(
        landing.with_digests(manifest, verification.filter("status = 'recorded'"))
    )
    if failed_count := report.counts()["failed"]:
        log.error(
            "verification failed: %d listed files are not usable, see %s",
            failed_count,
            report.path,
        )
    return verification


def write_raw_tables(
    warehouse: Warehouse,
    files: DataFrame,
    registries: Sequence[str] = tuple(schemas.REGISTRIES),
) -> None:
    """Extract each registry whose raw table is missing or stale, storing load counts in the table's metadata.

    An existing table is left unchanged if its registry has no remaining archives or a streaming job maintains it.
    """
    get_deliveries = cache(
        partial(landing.deliveries, files.filter(F.col("registry").isin(*registries)))
    )

    def is_up_to_date(registry: str) -> bool:
        table = warehouse.raw(registry)
        if not table.exists():
            return False
        return registry not in get_deliveries() or table.note("source") in (
            None,
            get_deliveries()[registry]["source"],
        )

    pending = [registry for registry in registries if not is_up_to_date(registry)]
    for registry in registries:
        if registry not in pending:
            log.info("raw %s is complete; skipped", registry)
    if not pending:
        return
    unpack_archives = partial(Exports, files.filter(F.col("registry").isin(pending)))
    exports, deliveries = run_concurrently(
        warehouse.spark, unpack_archives, get_deliveries
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(
                _write_raw_table,
                warehouse,
                exports,
                name,
                deliveries.get(name, EMPTY_DELIVERY),
            )
            for name in pending
        ),
    )


def _write_raw_table(
    warehouse: Warehouse, exports: Exports, registry: str, delivery: dict
) -> None:
    if not delivery["archives"]:
        log.warning("no %s archive has landed; its raw table is empty", registry)
    report = warehouse.report(f"skipped_{registry}")
    report.publish(exports.skipped_members().filter(F.col("registry") == registry))
    if skipped_count := report.counts()["rows"]:
        log.warning(
            "%d %s archives or members were skipped, see %s",
            skipped_count,
            registry,
            report.path,
        )
    observation = Observation()
    warehouse.raw(registry).publish(
        exports.rows(registry, observation).drop("file_name"),
        notes=lambda: dict.fromkeys(LOAD_COUNTS, 0)
        | delivery
        | {"skipped": skipped_count}
        | observation.get,
    )


def extract_all_sources(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the extract phase: write the four raw tables and return their load counts."""
    warehouse = Warehouse(spark, output_dir)
    write_raw_tables(warehouse, landing.read_archives(spark, landing_dir))
    load_counts = {
        registry: warehouse.raw(registry).counts() for registry in schemas.REGISTRIES
    }
    rows = [
        (name, *(counts.get(key) for key in [*LOAD_COUNTS, "rows"]))
        for name, counts in load_counts.items()
    ]
    schema_fields = [
        "registry string",
        *(f"{name} long" for name in [*LOAD_COUNTS, "rows_written"]),
    ]
    return create_local_df(spark, rows, ", ".join(schema_fields))


def _extract(
    spark: SparkSession, landing_dir: str, output_dir: str | None, registry: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    write_raw_tables(warehouse, landing.read_archives(spark, landing_dir), [registry])
    return warehouse.raw(registry).read()


def extract_establishments(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract raw establishments from the first CSV member of each zip, rejecting files with missing columns."""
    return _extract(spark, landing_dir, output_dir, "establishments")


def extract_legal_units(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract raw legal units from the first CSV member of each zip. Columns or the entire source may be missing."""
    return _extract(spark, landing_dir, output_dir, "legal_units")


def extract_associations(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract raw associations from every CSV member of each zip, using each member's own header and encoding."""
    return _extract(spark, landing_dir, output_dir, "associations")


def extract_addresses(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract raw addresses from gzipped CSV files, dropping rows without coordinates."""
    return _extract(spark, landing_dir, output_dir, "addresses")


def archive_member_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report each archived CSV file's encoding, whether it is ingested, and its malformed records."""
    return Exports(landing.read_archives(spark, landing_dir)).audit()
