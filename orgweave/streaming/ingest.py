"""Streaming ingestion of archives and establishment rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave import schemas
from orgweave.operators.joins import skew_join
from orgweave.plans.inputs import Inputs
from orgweave.registry import cleaning, linking, unified
from orgweave.session import run_concurrently
from orgweave.sources import landing, scratch, snapshots
from orgweave.sources.exports import Exports
from orgweave.streaming.batches import run_until_caught_up
from orgweave.streaming.tables import AppendTable
from orgweave.warehouse import Warehouse

LEDGER_SCHEMA = "file_name string, registry string, status string, rows_appended long"


def stream_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each usable archive's rows to its registry's raw table exactly once, and return the ingestion ledger."""
    warehouse = Warehouse(spark, output_dir)
    root = f"{warehouse.root}/landing_ingest"
    ledger = AppendTable(spark, f"{root}/ledger", LEDGER_SCHEMA)

    @scratch.scope()
    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        manifest_df = snapshots.read(spark, landing_dir, "landing_manifest")
        verification_df = scratch.stage(
            landing.verify(files_df, manifest_df).filter("status != 'missing'")
        )
        exports = Exports(landing.filter_usable_files(files_df, verification_df))

        def append_raw_rows(registry: str) -> DataFrame:
            return (
                warehouse.raw(registry)
                .append(batch_id, exports.rows(registry))
                .select("file_name")
            )

        appended_dfs = run_concurrently(
            spark,
            *(partial(append_raw_rows, registry) for registry in schemas.REGISTRIES),
        )
        entries_df = (
            files_df.select("file_name", "registry")
            .join(verification_df.select("file_name", "status"), "file_name")
            .join(
                reduce(DataFrame.union, appended_dfs).groupBy("file_name").count(),
                "file_name",
                "left",
            )
        )
        ledger.append(
            batch_id,
            entries_df.withColumn("rows_appended", F.zeroifnull("count")).drop("count"),
        )

    run_until_caught_up(
        landing.read_archive_stream(
            spark, landing_dir, files_per_batch
        ).writeStream.foreachBatch(ingest_batch),
        root,
    )
    return ledger.read()


def stream_unified_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean new establishment rows, enrich them with the best name, link and coordinates, and append to a table."""
    root = f"{Warehouse(spark, output_dir).root}/enriched_establishments"
    lookups = unified.Partners.of(Inputs(spark, data_dir).registries()).staged()
    establishments_df = cleaning.establishments(
        snapshots.read_stream(spark, data_dir, "establishments", files_per_batch)
    )
    enriched_df = linking.with_best_link(
        skew_join(
            unified.enrich_sites(establishments_df, lookups),
            lookups.claims,
            "siret",
            "left",
        )
    ).select(
        "siret",
        "siren",
        "name",
        "enseigne",
        "postal_code",
        "naf",
        "status",
        "link.id_rna",
        linking.match_method_from_tier().alias("rna_match_method"),
        "latitude",
        "longitude",
        "is_ban_validated",
    )
    run_until_caught_up(
        enriched_df.writeStream.format("parquet").option("path", f"{root}/rows"), root
    )
    return spark.read.schema(enriched_df.schema).parquet(f"{root}/rows")
