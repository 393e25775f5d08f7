"""Streaming jobs over the establishment change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.joins import replace_keys, filter_by_keys
from orgweave.plans.inputs import Inputs
from orgweave.registry import changes, cleaning, statistics, unified
from orgweave.sources import scratch, snapshots
from orgweave.streaming.batches import run_until_caught_up, create_stateful_batch_writer
from orgweave.streaming.tables import AppendTable, UpsertTable
from orgweave.warehouse import Warehouse

STATE_COLUMNS = ["name_etab", "enseigne", "postal_code", "naf", "status", "ban_key"]

# A site row's contribution to the statistics: `copies` is the number of unified rows with these values.
CONTRIBUTION_COLUMNS = [
    "siret",
    "postal_code",
    "naf",
    "status",
    "is_association",
    "copies",
]


def _read_update_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return cleaning.updates(
        snapshots.read_stream(spark, data_dir, "establishment_updates", files_per_batch)
    )


def _aggregate_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update so far for each siret. Using `max` allows partial aggregation before the shuffle."""
    value_columns = [
        name
        for name in updates.columns
        if name not in ("siret", "changed_at", "update_id")
    ]
    latest_updates = updates.groupBy("siret").agg(
        F.max(F.struct("changed_at", "update_id", *value_columns)).alias("winner")
    )
    return latest_updates.select("siret", "winner.*").select(updates.columns)


def stream_update_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest state of every changed site, handling out-of-order updates."""
    root = f"{Warehouse(spark, output_dir).root}/changed_establishments"
    value_columns = [
        F.when(~F.col("is_deleted"), F.col(name)).alias(name) for name in STATE_COLUMNS
    ]
    states = _read_update_stream(spark, data_dir, files_per_batch).select(
        "siret", "update_id", "changed_at", "is_deleted", *value_columns
    )
    table = UpsertTable(spark, f"{root}/rows", states.schema, ["siret"])
    run_until_caught_up(
        create_stateful_batch_writer(_aggregate_latest_updates(states), table.upsert),
        root,
    )
    return table.read()


def stream_postal_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the published postal statistics as sites open, close, move and change activity.

    Each batch subtracts the changed sites' previous contributions from the totals per postal code and activity,
    and adds their new contributions. Unchanged sites are not recounted.
    """
    warehouse = Warehouse(spark, output_dir)
    root = f"{warehouse.root}/live_postal_stats"
    registries = Inputs(spark, data_dir).registries()
    partners = unified.Partners.of(registries).staged()

    def compute_contributions(sites: DataFrame) -> DataFrame:
        return unified.compute_site_weights(
            unified.enrich_sites(sites, partners), partners
        ).select(CONTRIBUTION_COLUMNS)

    snapshot_table = warehouse.table("live_postal_stats/snapshot_shares")
    snapshot_contributions = snapshot_table.ensure(
        lambda: compute_contributions(registries.sites)
    ).read()
    snapshot_totals = statistics.activity_totals(snapshot_contributions)
    contributions_table = UpsertTable(
        spark, f"{root}/changed_shares", snapshot_contributions.schema, ["siret"]
    )
    totals_table = AppendTable(spark, f"{root}/totals", snapshot_totals.schema)

    def process_batch(batch_id: int, latest_updates: DataFrame) -> None:
        sirets = latest_updates.select("siret")
        contributions = compute_contributions(
            changes.get_upserted_sites(latest_updates)
        )
        # A deleted site keeps a null row as a tombstone, which masks its snapshot contribution in later batches.
        new_contributions = scratch.stage(sirets.join(contributions, "siret", "left"))
        overrides = filter_by_keys(contributions_table.read(batch_id - 1), sirets)
        old_contributions = replace_keys(
            filter_by_keys(snapshot_contributions, sirets),
            overrides.select("siret"),
            overrides,
        )
        delta = statistics.activity_totals(
            new_contributions.union(
                old_contributions.withColumn("copies", -F.col("copies"))
            )
        )
        previous_totals = (
            totals_table.read(batch_id - 1, batch_id - 1)
            if batch_id
            else snapshot_totals
        )
        contributions_table.upsert(batch_id, new_contributions)
        totals = totals_table.append(
            batch_id, statistics.add_totals(previous_totals, delta)
        )
        warehouse.stats.publish(statistics.postal_stats(totals))

    run_until_caught_up(
        create_stateful_batch_writer(
            _aggregate_latest_updates(
                _read_update_stream(spark, data_dir, files_per_batch)
            ),
            process_batch,
        ),
        root,
    )
    if not totals_table.exists():
        warehouse.stats.publish(statistics.postal_stats(snapshot_totals))
    return warehouse.stats.read()
