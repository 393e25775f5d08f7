"""The search corpus and its inverted index."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.identifiers import dept_of
from orgweave.functions.text import null_to_empty, terms
from orgweave.registry import unified
from orgweave.registry.cleaning import Registries
from orgweave.sources.scratch import stage_with_count

INDEXED_COLUMNS = ("siret", "name", "enseigne")
CORPUS_COLUMNS = (
    *INDEXED_COLUMNS,
    "city",
    "postal_code",
    "dept",
    "is_association",
    "status",
)
RECORD_COLUMNS = tuple(name for name in CORPUS_COLUMNS if name != "dept")
ENTRY_COLUMNS = ("name_count", "enseigne_count", "doc_length")
# What searches filter and count by. Postings repeat it, so that matching and ranking never read the corpus.
FILTER_COLUMNS = ("postal_code", "is_association")


def _is_searchable() -> Column:
    return F.isnotnull("name") & F.isnotnull("postal_code")


def get_searchable_records(registries: Registries, columns: Sequence[str]) -> DataFrame:
    """Each site's first unified row that has a name and a postal code."""
    return unified.unique_records(registries, columns, among=_is_searchable())


def corpus(registries: Registries) -> DataFrame:
    """One document per searchable site. No column is null."""
    return _to_documents(get_searchable_records(registries, RECORD_COLUMNS))


def build_corpus_from_unified(unified_rows: DataFrame) -> DataFrame:
    """`corpus` from a unified table that has already been built."""
    return _to_documents(
        unified.deduplicate_stored_by_siret(
            unified_rows.filter(_is_searchable()), RECORD_COLUMNS
        )
    )


def _to_documents(records: DataFrame) -> DataFrame:
    filled = {
        "enseigne": null_to_empty("enseigne"),
        "city": null_to_empty("city"),
        "dept": dept_of("postal_code"),
    }
    return records.withColumns(filled).select(*CORPUS_COLUMNS)


def postings(documents: DataFrame) -> DataFrame:
    """One row per term and document that holds it. Terms are counted within the row, without a shuffle."""
    tokenised = documents.withColumns(
        {"name": terms("name"), "enseigne": terms("enseigne")}
    )
    return tokenised.withColumn(
        "term", F.explode(F.array_union("name", "enseigne"))
    ).selectExpr(
        "term",
        "siret",
        "size(name) - size(array_remove(name, term)) AS name_count",
        "size(enseigne) - size(array_remove(enseigne, term)) AS enseigne_count",
        "size(name) + size(enseigne) AS doc_length",
        *(name for name in FILTER_COLUMNS if name in documents.columns),
    )


def term_frequency() -> Column:
    """How often a posting's term occurs in its document."""
    return F.col("name_count") + F.col("enseigne_count")


def vocabulary(entries: DataFrame) -> DataFrame:
    return entries.groupBy("term").agg(F.count("*").alias("doc_count"))


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """The inserts, updates and deletes that turn the old postings into the new."""
    before = old.select("term", "siret", F.struct(*ENTRY_COLUMNS).alias("before"))
    after = new.select("term", "siret", F.struct(*ENTRY_COLUMNS).alias("after"))
    action = (
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("after"), "delete")
        .otherwise("update")
    )
    changed = before.join(after, ["term", "siret"], "full").filter(
        "before IS DISTINCT FROM after"
    )
    return changed.select("term", "siret", action.alias("action"), "after.*")


class IndexTable(Protocol):
    """A table of the index, which may be laid out so that the rows of some keys can be read alone."""

    def read(self) -> DataFrame: ...

    def holding(self, keys: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class UnsortedIndexTable:
    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows

    def holding(self, keys: DataFrame) -> DataFrame:
        return self.rows


@dataclass(frozen=True)
class SearchIndex:
    """A corpus by `dept`, its postings and vocabulary by `term`, and the two totals that relevance scores need."""

    documents: IndexTable
    postings: IndexTable
    vocabulary: IndexTable
    document_count: int
    mean_length: float

    @classmethod
    def build(cls, documents: DataFrame) -> "SearchIndex":
        """Index a corpus for this application only."""
        documents, document_count = stage_with_count(documents)
        entries, total_length = stage_with_count(
            postings(documents), F.sum(term_frequency())
        )
        parts = map(UnsortedIndexTable, (documents, entries, vocabulary(entries)))
        return cls(*parts, document_count, total_length / max(document_count, 1))
