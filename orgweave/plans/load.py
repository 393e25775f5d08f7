"""Load jobs that publish links, unified records, statistics and search tables from the clean registries."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.joins import replace_keys
from orgweave.plans.inputs import Inputs
from orgweave.registry import linking, statistics, unified
from orgweave.registry.cleaning import Registries
from orgweave.search import index
from orgweave.session import create_local_df, run_concurrently
from orgweave.sources import scratch
from orgweave.warehouse import Warehouse

# Each task sorts the documents it reads. Spark assigns a task at most a few dozen files, so this bounds the sort size.
DOCUMENTS_PER_FILE = 50_000


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return `rows` with a row count observation, and a getter to call after the first query that fully scans it."""
    observation = Observation()

    def get_row_count() -> int:
        try:
            return observation.get["rows"]
        except (KeyError, Py4JJavaError):
            # Spark prunes subplans that turn out to be empty, which also drops their observations.
            return rows.count()

    return rows.observe(observation, F.count("*").alias("rows")), get_row_count


def publish_records(
    warehouse: Warehouse, registries: Registries, every_key: bool = False
) -> DataFrame:
    """Publish the links, then publish and return the unified table built from them."""
    sites, get_site_count = _observe_row_count(registries.sites)
    warehouse.links.replace(linking.links(sites, registries.associations), every_key)
    return publish_unified(warehouse, registries, every_key, get_site_count())


def publish_unified(
    warehouse: Warehouse,
    registries: Registries,
    every_key: bool,
    site_count: int | None = None,
) -> DataFrame:
    """Build the unified table from the published links, then publish and return it."""
    unified_df = unified.records(registries, warehouse.links.read())
    return warehouse.unified.replace(
        unified_df,
        every_key,
        registries.sites.count() if site_count is None else site_count,
    )


def _compute_postal_stats(unified_rows: DataFrame) -> DataFrame:
    return statistics.postal_stats(statistics.activity_totals(unified_rows))


def publish_stats(warehouse: Warehouse) -> None:
    """Compute and publish postal code statistics from the published unified table."""
    warehouse.stats.publish(
        _compute_postal_stats(warehouse.unified.read()),
        notes=warehouse.unified.followed,
    )


def replace_records(warehouse: Warehouse, sirets: DataFrame, rows: DataFrame) -> None:
    """Replace the unified records for `sirets` with `rows`, and recompute stats for their old and new postal codes.

    Falls back to a full recompute if an interrupted job left the statistics stale, or if the table has no lookup
    copy keyed by postal code.
    """
    table, stats = warehouse.unified, warehouse.stats
    stats_up_to_date = stats.note("follows") == table.version()
    old_rows = table.replace_sites(sirets, rows)
    if stats_up_to_date and table.by("postal_code").exists():
        codes = scratch.stage(
            old_rows.unionByName(rows).select("postal_code").dropna().distinct()
        )
        update_stats = partial(
            replace_keys,
            keys=codes,
            replacements=_compute_postal_stats(table.look_up(codes)),
        )
        stats.rewrite(codes, update_stats, notes=table.followed)
    elif stats.exists():
        publish_stats(warehouse)


def publish_search_tables(
    warehouse: Warehouse, registries: Registries, every_key: bool = False
) -> None:
    """Publish the search corpus and its index."""
    _publish_documents(warehouse, index.corpus(registries), every_key)


def _publish_documents(
    warehouse: Warehouse, documents: DataFrame, every_key: bool
) -> None:
    documents, get_document_count = _observe_row_count(documents)
    staged_df = scratch.stage(documents, maxRecordsPerFile=DOCUMENTS_PER_FILE)
    warehouse.publish_search(staged_df, every_key, get_document_count())


def publish_derived(warehouse: Warehouse) -> None:
    """Publish the statistics and all search tables derived from the published unified table."""
    run_concurrently(
        warehouse.spark,
        partial(publish_stats, warehouse),
        lambda: _publish_documents(
            warehouse,
            index.build_corpus_from_unified(warehouse.unified.read()),
            every_key=True,
        ),
    )


def publish_unit_names(
    warehouse: Warehouse, units: DataFrame, count: int | None = None
) -> None:
    warehouse.unit_names.publish(units, size=units.count() if count is None else count)


def publish_all(warehouse: Warehouse, registries: Registries) -> None:
    """Overwrite the six published tables, including their copies for every lookup key."""
    units, get_unit_count = _observe_row_count(registries.units)
    with scratch.freeing_shuffles(warehouse.spark), scratch.scope():
        publish_records(warehouse, replace(registries, units=units), every_key=True)
        run_concurrently(
            warehouse.spark,
            partial(publish_unit_names, warehouse, registries.units, get_unit_count()),
            partial(publish_derived, warehouse),
        )


def published(spark: SparkSession, data_dir: str, output_dir: str | None) -> Warehouse:
    """Return the warehouse in `data_dir` if loaded, otherwise the one in `output_dir`, loading it if needed."""
    if (warehouse := Warehouse(spark, data_dir)).is_loaded():
        return warehouse
    if not (warehouse := Warehouse(spark, output_dir)).is_loaded():
        publish_all(warehouse, Inputs(spark, data_dir).registries())
    return warehouse


def load_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load phase: overwrite the six published tables and return their row and distinct key counts."""
    warehouse = Warehouse(spark, output_dir)
    publish_all(warehouse, Inputs(spark, data_dir).registries())
    # Reuse write-time row counts as key counts: stats and corpus have one row per key, and vocabulary one per term.
    key_tables = {
        warehouse.stats: warehouse.stats,
        warehouse.corpus: warehouse.corpus,
        warehouse.index: warehouse.vocabulary,
    }
    known_counts = [
        (table.name, table.note("rows"), key_table.note("rows"))
        for table, key_table in key_tables.items()
    ]
    key_columns = {
        warehouse.unit_names: "siren",
        warehouse.links: "siret",
        warehouse.unified: "siret",
    }
    count_dfs = (
        table.read().select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
        )
        for table, key in key_columns.items()
    )
    schema = "table_name string, row_count long, key_count long"
    return reduce(DataFrame.union, count_dfs).union(
        create_local_df(spark, known_counts, schema)
    )


def link_associations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish site-to-association links, matching on siret and then on siren for unmatched sites."""
    inputs = Inputs(spark, data_dir)
    links = linking.links(inputs.sites(), inputs.associations())
    return Warehouse(spark, output_dir).links.replace(links)


def unified_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every site with its resolved name, association link and coordinates."""
    return publish_records(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).registries()
    )


def unified_without_legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified records as if the optional legal unit source were missing."""
    inputs = Inputs(spark, data_dir)
    empty_inputs = Inputs(spark, scratch.new_folder(spark))
    registries = Registries(
        inputs.sites(), empty_inputs.units(), inputs.associations(), inputs.addresses()
    )
    links = scratch.stage(linking.links(registries.sites, registries.associations))
    return unified.records(registries, links).select(
        "siret",
        "siren",
        "name",
        "enseigne",
        "categorie_entreprise",
        "postal_code",
        "status",
        "id_rna",
        "latitude",
        "longitude",
    )


def unique_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one unified record per site, deduplicated deterministically."""
    return Inputs(spark, data_dir).records()


def postal_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish organisation counts and the most frequent activity per postal code."""
    stats = statistics.postal_stats(Inputs(spark, data_dir).activity_totals())
    return Warehouse(spark, output_dir).stats.publish(stats).read()


def search_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one search document per site with a name and postal code, partitioned by department."""
    return Warehouse(spark, output_dir).corpus.replace(
        index.corpus(Inputs(spark, data_dir).registries())
    )


def search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the corpus and its case- and accent-insensitive index of names and trade names."""
    warehouse = Warehouse(spark, output_dir)
    publish_search_tables(warehouse, Inputs(spark, data_dir).registries())
    return warehouse.index.read()
