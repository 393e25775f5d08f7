"""Readers for the input tables in a job's data directory.

A data directory contains source tables, build output, or both. Materialized tables are read directly; the rest
are derived from their upstream tables. This lets the same job run against either a published registry or raw
snapshots.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orgweave.operators.joins import replace_keys, filter_by_keys
from orgweave.registry import changes, cleaning, lookups, statistics, unified
from orgweave.registry.cleaning import Registries
from orgweave.search import index
from orgweave.sources import scratch, snapshots
from orgweave.sources.tables import Table
from orgweave.warehouse import Warehouse


def _read_or_derive(table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
    return table.read() if table.exists() else derive()


class Inputs:
    """Reader for a data directory's tables at every pipeline stage, from raw data to the search index."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.built = Warehouse(spark, data_dir)

    def raw(
        self, registry: str, reader: Callable[..., DataFrame] = snapshots.read
    ) -> DataFrame:
        return _read_or_derive(
            self.built.raw(registry),
            lambda: reader(self.spark, self.data_dir, registry),
        )

    def raw_units(self) -> DataFrame:
        """Read the optional raw legal units. If they are missing, only site-level names are available."""
        return self.raw("legal_units", snapshots.read_optional)

    def _clean(
        self, registry: str, cleaner: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return _read_or_derive(
            self.built.clean(registry), lambda: cleaner(self.raw(registry))
        )

    def snapshot_sites(self) -> DataFrame:
        return self._clean("establishments", cleaning.establishments)

    def sites(self) -> DataFrame:
        """Return the snapshot's sites merged with any change feed updates since applied in this directory."""
        sites = self.snapshot_sites()
        updates = self.built.applied_updates()
        return (
            sites
            if updates is None
            else replace_keys(
                sites, updates.select("siret"), changes.get_upserted_sites(updates)
            )
        )

    def sites_of(self, sirets: DataFrame) -> DataFrame:
        """Return `sites` filtered to the given sirets. Raw snapshots are filtered before cleaning."""
        if (
            self.built.clean("establishments").exists()
            or self.built.applied_updates() is not None
        ):
            return filter_by_keys(self.sites(), sirets)
        return cleaning.establishments(
            filter_by_keys(
                cleaning.with_clean_siret(self.raw("establishments")), sirets
            )
        )

    def units(self) -> DataFrame:
        return cleaning.legal_units(self.raw_units())

    def associations(self) -> DataFrame:
        return self._clean("associations", cleaning.associations)

    def associations_with(self, *raw_columns: str) -> DataFrame:
        return cleaning.associations(self.raw("associations"), keep=raw_columns)

    def addresses(self) -> DataFrame:
        return self._clean("addresses", cleaning.addresses)

    def registries(self) -> Registries:
        return Registries(
            self.sites(), self.units(), self.associations(), self.addresses()
        )

    def records(
        self, columns: Sequence[str] = unified.COLUMNS, needed: DataFrame | None = None
    ) -> DataFrame:
        """Return one unified record per site. If `needed` is given, sirets not in it may be omitted."""
        if self.built.unified.exists():
            df = (
                self.built.unified.read()
                if needed is None
                else self.built.unified.look_up(needed.select("siret"))
            )
            return unified.deduplicate_by_siret(df, columns)
        if needed is None:
            return unified.unique_records(self.registries(), columns)
        subset = Registries(
            self.sites_of(needed.select("siret")),
            self.units(),
            self.associations(),
            self.addresses(),
        )
        return unified.build_unique_records_for_subset(subset, columns)

    def activity_totals(self) -> DataFrame:
        df = _read_or_derive(
            self.built.unified, lambda: unified.build_weighted_sites(self.registries())
        )
        return statistics.activity_totals(df)

    def postal_stats(self) -> DataFrame:
        return _read_or_derive(
            self.built.stats, lambda: statistics.postal_stats(self.activity_totals())
        )

    def records_and_stats(self, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return `records` and `postal_stats`, sharing one pass over the sites if neither is materialized."""
        if self.built.unified.exists() or self.built.stats.exists():
            return self.records(columns), self.postal_stats()
        registries = self.registries()
        lookup_tables = unified.Partners.of(registries)
        enriched_df = scratch.stage(
            unified.enrich_sites(registries.sites, lookup_tables)
        )
        totals = statistics.activity_totals(
            unified.compute_site_weights(enriched_df, lookup_tables)
        )
        return unified.deduplicate_enriched_sites(
            enriched_df, lookup_tables, columns
        ), statistics.postal_stats(totals)

    def corpus(self) -> DataFrame:
        return _read_or_derive(
            self.built.corpus, lambda: index.corpus(self.registries())
        )

    def search_index(self) -> index.SearchIndex:
        return (
            self.built.search_index()
            if self.built.has_search()
            else index.SearchIndex.build(self.corpus())
        )

    def vocabulary(self) -> DataFrame:
        def build_vocabulary() -> DataFrame:
            return index.vocabulary(
                index.postings(
                    index.get_searchable_records(
                        self.registries(), index.INDEXED_COLUMNS
                    )
                )
            )

        return _read_or_derive(self.built.vocabulary, build_vocabulary)

    def updates(self) -> DataFrame:
        return cleaning.updates(
            snapshots.read(self.spark, self.data_dir, "establishment_updates")
        )

    def request_log(self) -> DataFrame:
        return snapshots.read(self.spark, self.data_dir, "api_requests")

    def requests(self, endpoint: str) -> DataFrame:
        return lookups.get_endpoint_requests(self.request_log(), endpoint)
