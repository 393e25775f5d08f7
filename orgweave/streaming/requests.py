"""Streaming jobs over the API request log: serve lookups and monitor service health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.functions.dates import HOUR_SECONDS, time_bucket
from orgweave.functions.identifiers import clean_siret, is_siret
from orgweave.operators.joins import filter_by_keys
from orgweave.plans.inputs import Inputs
from orgweave.registry import lookups, monitoring
from orgweave.session import create_local_df
from orgweave.sources import snapshots
from orgweave.sources.tables import Layout, Table
from orgweave.streaming.batches import (
    run_until_caught_up,
    deduplicate_stream,
    create_stateful_batch_writer,
)
from orgweave.streaming.tables import AppendTable, UpsertTable
from orgweave.warehouse import Warehouse


def stream_record_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Resolve deduplicated site lookups against the published unified table and append the responses to a table.

    If the registry has not been built, the first run publishes the records it needs.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    root = f"{warehouse.root}/lookup_answers"
    fallback_table = (
        None
        if inputs.built.unified.exists()
        else warehouse.table("unique_records").ensure(inputs.records)
    )

    def build_responses(requests: DataFrame) -> DataFrame:
        records = (
            fallback_table.read()
            if fallback_table
            else inputs.records(needed=lookups.get_requested_sirets(requests))
        )
        return lookups.build_record_responses(requests, lookups.documents(records))

    request_log = snapshots.read_stream(
        spark, data_dir, "api_requests", files_per_batch
    )
    unique_lookups = deduplicate_stream(
        request_log.filter("endpoint = 'siret'").select("request_id", "argument"),
        ["request_id"],
    )
    table = AppendTable(spark, f"{root}/rows", lookups.RECORD_RESPONSE_SCHEMA)
    run_until_caught_up(
        create_stateful_batch_writer(
            unique_lookups,
            lambda batch_id, batch_df: table.append(
                batch_id, build_responses(batch_df)
            ),
        ),
        root,
    )
    return table.read()


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of requests, malformed requests and slow responses per endpoint."""
    root = f"{Warehouse(spark, output_dir).root}/request_health"
    request_log = snapshots.read_stream(
        spark, data_dir, "api_requests", files_per_batch
    )
    metrics = monitoring.get_request_health_metrics(request_log)
    table = UpsertTable(
        spark,
        f"{root}/rows",
        monitoring.aggregate_hourly_health(metrics).schema,
        monitoring.HOURLY_GROUP_KEYS,
    )

    def upsert_hourly_counts(batch_id: int, batch_df: DataFrame) -> None:
        previous_counts = filter_by_keys(
            table.read(batch_id - 1), batch_df.select(monitoring.HOURLY_GROUP_KEYS)
        )
        table.upsert(
            batch_id,
            monitoring.aggregate_hourly_health(
                previous_counts.unionByName(batch_df.drop("request_id"))
            ),
        )

    run_until_caught_up(
        create_stateful_batch_writer(
            deduplicate_stream(metrics, ["request_id"]), upsert_hourly_counts
        ),
        root,
    )
    return table.read()


def stream_stale_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each lookup to its site's updates from the preceding week, however late either side arrives.

    Without a watermark, a stream-stream join would keep all rows for a hot key in a single task's state. Past
    events are instead stored in a table partitioned by week, and each batch reads only its own and adjacent weeks.
    """
    root = f"{Warehouse(spark, output_dir).root}/stale_lookups"
    requests = (
        snapshots.read_stream(spark, data_dir, "api_requests", files_per_batch)
        .filter((F.col("endpoint") == "siret") & is_siret("argument"))
        .selectExpr("request_id", "argument AS siret", "requested_at")
    )
    updates = (
        snapshots.read_stream(spark, data_dir, "establishment_updates", files_per_batch)
        .select(
            "update_id",
            clean_siret("siret").alias("siret"),
            "change_kind",
            "changed_at",
        )
        .filter("siret IS NOT NULL")
    )
    events = deduplicate_stream(
        requests.unionByName(updates, allowMissingColumns=True),
        ["request_id", "update_id"],
    )
    week = time_bucket(
        F.coalesce("requested_at", "changed_at"), monitoring.STALE_HOURS * HOUR_SECONDS
    )
    events = events.withColumn("week", week)
    history_table = Table(
        spark, f"{root}/events", Layout("week", ["siret"], hashed=False)
    )
    empty_df = create_local_df(spark, [], events.schema)
    pairs_table = AppendTable(spark, f"{root}/rows", monitoring.STALE_LOOKUP_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        weeks_to_scan = batch_df.selectExpr(
            "explode(sequence(week - 1, week + 1)) AS week"
        )
        past_events = (
            history_table.holding(weeks_to_scan) if history_table.exists() else empty_df
        )
        pairs_table.append(
            batch_id,
            _find_stale_pairs(batch_df, past_events.union(batch_df)).union(
                _find_stale_pairs(past_events, batch_df)
            ),
        )
        history_table.append(batch_id, batch_df)

    run_until_caught_up(create_stateful_batch_writer(events, process_batch), root)
    return pairs_table.read()


def _find_stale_pairs(lookup_source: DataFrame, update_source: DataFrame) -> DataFrame:
    return monitoring.find_stale_lookups(
        lookup_source.filter("request_id IS NOT NULL").select(
            "request_id", "siret", "requested_at"
        ),
        update_source.filter("update_id IS NOT NULL").select(
            "update_id", "siret", "change_kind", "changed_at"
        ),
    )
