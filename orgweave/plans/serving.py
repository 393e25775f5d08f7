"""Serving jobs: responses to logged lookups, and records formatted for downstream consumers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.plans import load
from orgweave.plans.inputs import Inputs
from orgweave.registry import directories, linking, lookups, unified
from orgweave.session import run_concurrently
from orgweave.sources import scratch
from orgweave.warehouse import LOOKUP_KEYS, Warehouse


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested record for each site lookup, or a bad-format or not-found error."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.requests("siret")
    records = inputs.records(needed=lookups.get_requested_sirets(requests))
    return lookups.build_record_responses(requests, lookups.documents(records))


def lookup_postal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested area profile for each postal code request, or an error."""
    inputs = Inputs(spark, data_dir)
    return lookups.build_postal_stats_responses(
        inputs.requests("stats"), inputs.postal_stats()
    )


def lookup_postal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact area profile for each distribution request, or an error."""
    inputs = Inputs(spark, data_dir)
    return lookups.build_postal_distribution_responses(
        inputs.requests("distribution"), inputs.postal_stats()
    )


def route_search_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search box query as a site id, a text search or invalid input."""
    return lookups.route_requests(Inputs(spark, data_dir).requests("search_box"))


def record_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's detail card: status label, address line, association id and area profile."""
    return lookups.build_detail_cards(
        *Inputs(spark, data_dir).records_and_stats(lookups.CARD_COLUMNS)
    )


def export_record_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one nested document per site as JSON Lines, then read back and return the export."""
    export_table = Warehouse(spark, output_dir).table(
        "record_documents", file_format="json"
    )
    return export_table.publish(
        lookups.documents(Inputs(spark, data_dir).records(lookups.DOCUMENT_COLUMNS))
    ).read()


def keyed_layout_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the unified table with one layout per lookup key, and count the rows matching each requested key."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load.publish_records(warehouse, inputs.registries(), every_key=True)
    key_columns = ["key_kind", "key_value"]
    requested_keys = scratch.stage(lookups.get_requested_keys(inputs.request_log()))

    def look_up_rows(kind: str) -> DataFrame:
        key_values = (
            requested_keys.filter(F.col("key_kind") == kind)
            .select("key_value")
            .toDF(kind)
        )
        return (
            warehouse.unified.look_up(key_values)
            .select(F.lit(kind), kind, "status")
            .toDF(*key_columns, "status")
        )

    counts = (
        reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(look_up_rows, kind) for kind in LOOKUP_KEYS)
            ),
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("status") == "open").alias("open_rows"),
        )
    )
    return requested_keys.join(counts, key_columns, "left").fillna(0)


def lookup_related_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all published sites that share a legal unit, name or association with a requested site."""
    warehouse = load.published(spark, data_dir, output_dir)
    requested_sirets = scratch.stage(
        lookups.get_requested_sirets(Inputs(spark, data_dir).requests("siret"))
    )
    tables = {
        "siren": warehouse.unified,
        "name": warehouse.unified,
        "id_rna": warehouse.links,
    }
    source_sites = scratch.stage(
        unified.deduplicate_by_siret(
            warehouse.unified.look_up(requested_sirets), list(tables)
        )
    )

    def find_related(kind: str) -> DataFrame:
        matches = tables[kind].look_up(source_sites.select(kind).dropna())
        return matches.select(
            F.lit(kind).alias("key_kind"), F.col(kind).alias("key_value"), "siret"
        )

    members = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(find_related, kind) for kind in tables)),
    )
    members = scratch.stage(members.distinct())
    return directories.with_site_details(
        members, warehouse.unified.look_up(members.select("siret"), exact=False)
    )


def postal_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the published documents for each requested postal code, ranked alphabetically."""
    keys = lookups.get_requested_keys(Inputs(spark, data_dir).request_log())
    postal_codes = scratch.stage(
        keys.filter("key_kind = 'postal_code'").selectExpr("key_value AS postal_code")
    )
    return directories.rank_alphabetically(
        load.published(spark, data_dir, output_dir).corpus.look_up(postal_codes)
    )


def association_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one record per association with all its linked sites, including associations that have none."""
    inputs = Inputs(spark, data_dir)
    links = scratch.stage(
        linking.get_distinct_links(inputs.sites(), inputs.associations())
    )
    sites = inputs.records(directories.LINKED_SITE_COLUMNS, needed=links)
    records = directories.association_records(
        inputs.associations_with(*directories.RAW_DETAIL_COLUMNS), links, sites
    )
    return (
        Warehouse(spark, output_dir)
        .table("association_records", key="id_rna")
        .publish(records)
        .read()
    )
