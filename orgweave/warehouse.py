"""Tables in an output directory: their paths, partition layouts and the synchronization of their lookup copies."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.operators.joins import make_key_replacer, filter_by_keys
from orgweave.operators.membership import bloom_filter, prefilter_by_keys
from orgweave.registry import changes, linking
from orgweave.search import index
from orgweave.session import create_local_df, run_concurrently
from orgweave.sources import scratch
from orgweave.sources.tables import Layout, Table

LOOKUP_KEYS = ("siret", "siren", "postal_code", "name")

# Terms are partitioned by a prefix of this length, so the completions of a query term are co-located.
POSTING_KEY_LENGTH, VOCABULARY_KEY_LENGTH = 3, 1


class SiteTable(Table):
    """A table with a `siret` column, plus copies partitioned for lookups by secondary keys.

    Each copy records its source table version as `follows`. A copy left stale by an interrupted job is rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        secondary_keys: Sequence[str],
        metrics_fn: Callable[[], Mapping[str, Column]] = dict,
    ):
        super().__init__(spark, path, layout)
        self.copies = {
            key: Table(spark, f"{path}_by_{key}", Layout(key, ["siret"]))
            for key in secondary_keys
        }
        self._measures = metrics_fn

    def by(self, key: str) -> Table:
        return self if key == self.layout.key else self.copies[key]

    def has_every_key(self) -> bool:
        return all(
            copy.note("follows") == self.version() for copy in self.copies.values()
        )

    def look_up(self, keys: DataFrame, exact: bool = True) -> DataFrame:
        """Return the rows matching a single-column DataFrame of any size, using the copy partitioned by that column.

        Callers that join the result to `keys` anyway can pass `exact=False`, which avoids a shuffle but may return
        false positives. `keys` is evaluated more than once.
        """
        (key,) = keys.columns
        candidates = self.by(key).holding(keys).filter(bloom_filter(keys)(key))
        return filter_by_keys(candidates, keys) if exact else candidates

    def replace(
        self, df: DataFrame, create_copies: bool = False, size_hint: int = 0
    ) -> DataFrame:
        """Overwrite the table and its existing copies. If `create_copies` is set, also create any missing copies."""
        df = self.publish(df, self._measures(), size=size_hint).read()
        copies = [
            copy for copy in self.copies.values() if create_copies or copy.exists()
        ]
        run_concurrently(
            self.spark, *(partial(self._write_copy, copy, df) for copy in copies)
        )
        return df

    def _write_copy(self, copy: Table, df: DataFrame) -> None:
        copy.publish(df, notes=self.followed, size=self.note("rows"))

    def replace_sites(self, sirets: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Replace the rows for `sirets` and return the old rows. Only the affected partitions are rewritten."""
        existing_rows = (
            self.holding(sirets) if self.layout.key == "siret" else self.read()
        )
        old_rows = scratch.stage(
            filter_by_keys(prefilter_by_keys(existing_rows, sirets), sirets)
        )
        affected_rows = old_rows.unionByName(new_rows)
        replace_rows = make_key_replacer(sirets, new_rows)
        previous_version = self.version()
        self.rewrite(affected_rows, replace_rows, self._measures())

        def sync_copy(copy: Table) -> None:
            if copy.note("follows") == previous_version:
                copy.rewrite(affected_rows, replace_rows, notes=self.followed)
            elif copy.exists():
                self._write_copy(copy, self.read())

        run_concurrently(
            self.spark, *(partial(sync_copy, copy) for copy in self.copies.values())
        )
        return old_rows

    def followed(self) -> dict[str, int]:
        return {"follows": self.version()}


def _link_tier_metrics() -> dict[str, Column]:
    return {
        method: F.count_if(F.col("match_method") == method)
        for method in linking.MATCH_SCORES
    }


def _coverage_metrics() -> dict[str, Column]:
    return {
        "with_association": F.count("id_rna"),
        "with_coordinates": F.count("latitude"),
    }


class Warehouse:
    """The tables in an output directory, which defaults to a scratch directory scoped to the application.

    Registry tables are stored in the root directory until a candidate is released, and then in that candidate's
    subdirectory. Each `Warehouse` is pinned to the release that was being served when it was created.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = output_dir or scratch.new_folder(spark)
        self.releases = self.table("releases")
        self._served = serving_dir = (
            self.candidate_folder(release)
            if (release := self.releases.version())
            else self.root
        )
        self.unit_names = Table(
            spark, f"{serving_dir}/legal_unit_names", Layout("siren")
        )
        self.links = SiteTable(
            spark,
            f"{serving_dir}/link_associations",
            Layout("siret"),
            ["id_rna"],
            _link_tier_metrics,
        )
        self.unified = SiteTable(
            spark,
            f"{serving_dir}/unified_records",
            Layout("siret"),
            LOOKUP_KEYS[1:],
            _coverage_metrics,
        )
        self.stats = Table(spark, f"{serving_dir}/postal_stats", Layout("postal_code"))
        dept_layout = Layout("dept", ["siret"], hashed=False)
        self.corpus = SiteTable(
            spark, f"{serving_dir}/search_corpus", dept_layout, ["postal_code"]
        )
        term_layout = Layout(
            "term", ["siret"], key_length=POSTING_KEY_LENGTH, extra=index.FILTER_COLUMNS
        )
        self.index = Table(spark, f"{serving_dir}/search_index", term_layout)
        self.vocabulary = Table(
            spark,
            f"{serving_dir}/search_vocabulary",
            Layout("term", key_length=VOCABULARY_KEY_LENGTH),
        )
        self.loaded_sources = Table(spark, f"{serving_dir}/loaded_sources")
        self._winners = Table(spark, f"{serving_dir}/winning_updates", Layout("siret"))

    def table(self, name: str, **layout_options) -> Table:
        return Table(self.spark, f"{self.root}/{name}", Layout(**layout_options))

    def raw(self, registry: str) -> Table:
        return Table(
            self.spark, f"{self._served}/raw/{registry}", Layout(extra=["file_name"])
        )

    def clean(self, registry: str) -> Table:
        return Table(self.spark, f"{self._served}/clean/{registry}")

    def report(self, name: str) -> Table:
        return self.table(f"reports/{name}")

    def candidate_folder(self, release: int) -> str:
        return f"{self.root}/candidates/{release}"

    def is_loaded(self) -> bool:
        """Return whether the warehouse contains all outputs of a full load."""
        site_tables = self.links, self.unified, self.corpus
        return (
            self.stats.exists()
            and self.has_search()
            and all(table.has_every_key() for table in site_tables)
        )

    def find(self, key: str, *values: str) -> DataFrame:
        """Return the unified rows where `key`, one of `LOOKUP_KEYS`, matches any of `values`."""
        return self.unified.look_up(
            create_local_df(self.spark, [(value,) for value in values], f"{key} string")
        )

    def _has_updates(self) -> bool:
        return self._winners.note("snapshot") == self.clean("establishments").version()

    def applied_updates(self) -> DataFrame | None:
        """Return the latest update per siret since establishments were last cleaned, or None if there was no feed."""
        return self._winners.read() if self._has_updates() else None

    def record_updates(self, feed: DataFrame) -> DataFrame:
        """Merge a feed with previously recorded updates and return the latest update for each siret in the feed."""
        latest_updates = scratch.stage(changes.get_latest_updates(feed))
        metadata = {"snapshot": self.clean("establishments").version()}
        if not self._has_updates():
            self._winners.publish(latest_updates, notes=lambda: metadata)
            return latest_updates
        self._winners.rewrite(
            latest_updates,
            lambda existing: changes.get_latest_updates(
                existing.unionByName(latest_updates)
            ),
            notes=lambda: metadata,
        )
        return scratch.stage(
            filter_by_keys(
                self._winners.holding(latest_updates), latest_updates.select("siret")
            )
        )

    def publish_search(
        self,
        documents: DataFrame,
        create_copies: bool = False,
        doc_count: int | None = None,
    ) -> None:
        """Publish a corpus with its postings and vocabulary. Passing the exact `doc_count` avoids a scan."""
        doc_count = documents.count() if doc_count is None else doc_count
        publish_index = partial(
            self._publish_index,
            documents,
            doc_count,
            {"follows": self.corpus.version() + 1},
        )
        run_concurrently(
            self.spark,
            partial(self.corpus.replace, documents, create_copies, doc_count),
            publish_index,
        )

    def _publish_index(
        self, documents: DataFrame, doc_count: int, sync_metadata: dict[str, int]
    ) -> None:
        """Publish the postings and vocabulary, storing the document count and total and mean length with the postings."""
        total_length = F.zeroifnull(F.sum(index.term_frequency()))
        length_metrics = {
            "total_length": total_length,
            "mean_length": total_length / max(doc_count, 1),
        }
        self.index.publish(
            index.postings(documents),
            length_metrics,
            lambda: sync_metadata | {"document_count": doc_count},
            doc_count,
        )
        self.vocabulary.publish(
            index.vocabulary(self.index.read()), notes=lambda: sync_metadata
        )

    def replace_documents(self, sirets: DataFrame, documents: DataFrame) -> DataFrame:
        """Apply `SiteTable.replace_sites` to the corpus and update its postings and vocabulary to match."""
        in_sync = all(
            table.note("follows") == self.corpus.version()
            for table in (self.index, self.vocabulary)
        )
        old_documents = self.corpus.replace_sites(sirets, documents)
        if not in_sync:
            self._publish_index(
                self.corpus.read(), self.corpus.note("rows"), self.corpus.followed()
            )
            return old_documents
        new_postings = index.postings(documents)
        signed_postings = new_postings.withColumn("sign", F.lit(1)).unionByName(
            index.postings(old_documents).withColumn("sign", F.lit(-1))
        )
        posting_deltas, length_delta = scratch.stage_with_count(
            signed_postings, F.sum(F.col("sign") * index.term_frequency())
        )
        doc_count = self.corpus.note("rows")
        total_length = self.index.note("total_length") + length_delta
        corpus_stats = {
            "document_count": doc_count,
            "total_length": total_length,
            "mean_length": total_length / max(doc_count, 1),
        }

        def update_doc_counts(terms: DataFrame) -> DataFrame:
            combined = terms.union(posting_deltas.select("term", "sign"))
            return (
                combined.groupBy("term")
                .agg(F.sum("doc_count").alias("doc_count"))
                .filter("doc_count > 0")
            )

        replace_postings = make_key_replacer(sirets, new_postings)
        run_concurrently(
            self.spark,
            partial(
                self.index.rewrite,
                posting_deltas,
                replace_postings,
                notes=lambda: corpus_stats | self.corpus.followed(),
            ),
            partial(
                self.vocabulary.rewrite,
                posting_deltas,
                update_doc_counts,
                notes=self.corpus.followed,
            ),
        )
        return old_documents

    def has_search(self) -> bool:
        return self.corpus.exists() and self.index.exists() and self.vocabulary.exists()

    def search_index(self) -> index.SearchIndex:
        corpus_stats = self.index.counts()
        tables = self.corpus, self.index, self.vocabulary
        return index.SearchIndex(
            *tables, corpus_stats["document_count"], corpus_stats["mean_length"]
        )
