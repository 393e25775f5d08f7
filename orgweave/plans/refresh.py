"""Incremental refresh jobs that apply a change feed instead of rebuilding tables.

Each site's rows are independent of other sites, so only updated sirets are recomputed and only the partitions
containing them are rewritten. Each job starts from the tables in its output directory, bootstrapping them from
the snapshots if they don't exist.
"""

from pyspark.sql import DataFrame, SparkSession

from orgweave.operators import comparison
from orgweave.plans import load
from orgweave.plans.inputs import Inputs
from orgweave.registry import changes, linking, unified
from orgweave.search import index
from orgweave.session import run_concurrently
from orgweave.sources import scratch, snapshots
from orgweave.warehouse import Warehouse


def merge_establishment_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the clean establishments, handling late-arriving and duplicate updates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("current_establishments", key="siret")
    _, latest_updates, received_count = run_concurrently(
        spark,
        lambda: table.ensure(lambda: changes.to_merge_target(inputs.snapshot_sites())),
        lambda: warehouse.record_updates(inputs.updates()),
        snapshots.read(spark, data_dir, "establishment_updates").count,
    )
    applied_counts = (
        changes.count_merge_outcomes(table.holding(latest_updates), latest_updates)
        .first()
        .asDict()
    )
    counts = applied_counts | {"ignored": received_count - sum(applied_counts.values())}
    table.rewrite(
        latest_updates,
        lambda target: changes.merge(target, latest_updates),
        notes=lambda: counts,
    )
    return changes.get_current_sites(table.read())


def snapshot_diff(
    spark: SparkSession, data_dir: str, newer_dir: str | None = None
) -> DataFrame:
    """Return sites added, removed or changed in a newer snapshot, or preview the change feed merge if none is given."""
    inputs = Inputs(spark, data_dir)
    old_sites = scratch.stage(inputs.snapshot_sites())
    if newer_dir:
        return comparison.diff(
            old_sites, Inputs(spark, newer_dir).snapshot_sites(), "siret"
        )
    merged_df = changes.merge(changes.to_merge_target(old_sites), inputs.updates())
    return comparison.diff(old_sites, changes.get_upserted_sites(merged_df), "siret")


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods (SCD Type 2) of each site's name, address, activity and status."""
    inputs = Inputs(spark, data_dir)
    return changes.build_site_history(inputs.snapshot_sites(), inputs.updates())


def area_site_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's weekly gains and losses of open sites from openings, closures and relocations."""
    inputs = Inputs(spark, data_dir)
    return changes.compute_weekly_turnover(
        changes.build_site_history(inputs.snapshot_sites(), inputs.updates()),
        inputs.updates(),
    )


def refresh_unified_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the published links, unified table and statistics. The result matches a full rebuild."""
    warehouse = Warehouse(spark, output_dir)
    registries = Inputs(spark, data_dir).registries()

    def bootstrap_tables() -> None:
        if not warehouse.unified.exists():
            load.publish_records(warehouse, registries)

    def recompute_changed_records() -> tuple[DataFrame, DataFrame, DataFrame]:
        latest_updates = warehouse.record_updates(Inputs(spark, data_dir).updates())
        changed = unified.prefilter_registries(
            registries.with_sites(changes.get_upserted_sites(latest_updates))
        )
        links = scratch.stage(linking.links(changed.sites, changed.associations))
        return (
            latest_updates.select("siret"),
            links,
            scratch.stage(unified.records(changed, links)),
        )

    _, (sirets, new_links, new_rows) = run_concurrently(
        spark, bootstrap_tables, recompute_changed_records
    )
    run_concurrently(
        spark,
        lambda: warehouse.links.replace_sites(sirets, new_links),
        lambda: load.replace_records(warehouse, sirets, new_rows),
    )
    return warehouse.unified.read()


def refresh_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the published corpus and index, and return the index entries that changed."""
    warehouse = Warehouse(spark, output_dir)
    registries = Inputs(spark, data_dir).registries()

    def bootstrap_tables() -> None:
        if not warehouse.has_search():
            load.publish_search_tables(warehouse, registries)

    def recompute_changed_documents() -> tuple[DataFrame, DataFrame]:
        latest_updates = warehouse.record_updates(Inputs(spark, data_dir).updates())
        changed = unified.prefilter_registries(
            registries.with_sites(changes.get_upserted_sites(latest_updates))
        )
        return latest_updates.select("siret"), scratch.stage(index.corpus(changed))

    _, (sirets, new_documents) = run_concurrently(
        spark, bootstrap_tables, recompute_changed_documents
    )
    old_documents = warehouse.replace_documents(sirets, new_documents)
    return index.diff_postings(
        index.postings(old_documents), index.postings(new_documents)
    )
