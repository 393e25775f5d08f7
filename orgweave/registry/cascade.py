"""Fallback record linkage tiers for associations and sites that are not linked by a declared siret."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.identifiers import has_postal_code, extract_siren
from orgweave.functions.text import fold
from orgweave.operators.edit_distance import edit_distance_join, within_reach
from orgweave.operators.joins import filter_by_keys, skew_join
from orgweave.operators.membership import prefilter_by_keys
from orgweave.operators.ranking import first_per_key
from orgweave.registry import linking, unified
from orgweave.registry.cleaning import Registries, has_full_address
from orgweave.session import run_concurrently
from orgweave.sources.scratch import stage, stage_all, stage_with_count

FUZZY_NAME = "FUZZY_NAME_CP"
ADDRESS_EXACT = "ADDRESS_EXACT"

# Fuzzy matching allows one edit per this many characters of the longer name.
CHARACTERS_PER_EDIT = 10

# Legal form code prefix that identifies non-profit associations.
NON_PROFIT_FORMS = "92"


class UnlinkedRecords(NamedTuple):
    """Unlinked sites and association rows, each with a `postal_code`, a `ban_key` and its normalised name as `text`.

    A site's `ban_key` is null unless its address is complete. Sites omit the column if `Evidence.names_only` is set.
    """

    sites: DataFrame
    associations: DataFrame


class Evidence:
    """Shared inputs for the linking tiers. Each is computed on first access and cached.

    With `names_only`, the street addresses of unlinked sites are neither cleaned nor shuffled for the tiers.
    """

    def __init__(
        self,
        registries: Registries,
        raw_legal_units: DataFrame,
        names_only: bool = False,
    ):
        self.registries = registries
        self.raw_legal_units = raw_legal_units
        self.names_only = names_only

    @cached_property
    def declared_links(self) -> DataFrame:
        return stage(
            linking.get_distinct_links(
                self.registries.sites, self.registries.associations
            )
        )

    @cached_property
    def leftovers(self) -> UnlinkedRecords:
        return UnlinkedRecords(
            *run_concurrently(
                self.raw_legal_units.sparkSession,
                self._unlinked_sites,
                self._unlinked_rows,
            )
        )

    def _unlinked_sites(self) -> DataFrame:
        input_columns = ["siret", "name", "postal_code", "is_association"]
        output_columns = ["siret", "postal_code", fold("name").alias("text")]
        if not self.names_only:
            input_columns += ["siren", "addr_num", "addr_street", "ban_key"]
            output_columns += [
                "siren",
                F.when(has_full_address(), F.col("ban_key")).alias("ban_key"),
            ]
        records = unified.unique_records(self.registries, input_columns)
        return stage(
            records.filter(
                ~F.col("is_association") & has_postal_code("postal_code")
            ).select(*output_columns)
        )

    def _unlinked_rows(self) -> DataFrame:
        associations = self.registries.associations.filter("id_rna IS NOT NULL").select(
            "id_rna",
            F.col("adrs_codepostal").alias("postal_code"),
            "ban_key",
            fold("titre_clean").alias("text"),
        )
        return stage(
            skew_join(
                associations,
                self.declared_links.select("id_rna").distinct(),
                "id_rna",
                "left_anti",
            )
        )


Tier = Callable[[Evidence], DataFrame]


def by_siret(evidence: Evidence) -> DataFrame:
    return evidence.declared_links.filter(F.col("match_method") == linking.SIRET_EXACT)


def by_siren(evidence: Evidence) -> DataFrame:
    return evidence.declared_links.filter(F.col("match_method") == linking.SIREN_EXACT)


def _max_edits(length: Column) -> Column:
    """Return the maximum edit distance for `length`, given that the other string may be longer by that distance."""
    return F.floor(length / (CHARACTERS_PER_EDIT - 1))


def by_similar_name(evidence: Evidence) -> DataFrame:
    """Fuzzy-match each unlinked site's name to the closest unlinked association title in the same postal code."""
    join_keys = ["postal_code", "text"]
    sites = evidence.leftovers.sites.filter("text != ''")
    titles = evidence.leftovers.associations.groupBy(*join_keys).agg(
        F.min("id_rna").alias("id_rna")
    )
    pairs = edit_distance_join(
        titles,
        within_reach(titles, sites, _max_edits, ["postal_code"]),
        _max_edits,
        block=["postal_code"],
        max_edits_of_longer=lambda length: F.floor(length / CHARACTERS_PER_EDIT),
    )
    max_length = F.greatest(F.length("left_text"), F.length("right_text"))
    scored_pairs = pairs.withColumns(
        {"text": F.col("left_text"), "match_score": 1 - F.col("distance") / max_length}
    )
    candidates = skew_join(scored_pairs, titles, join_keys).withColumn(
        "text", F.col("right_text")
    )
    best_matches = stage(
        first_per_key(candidates, join_keys, [F.desc("match_score"), "id_rna"])
    )
    links = skew_join(
        prefilter_by_keys(sites, best_matches.select(*join_keys)),
        best_matches,
        join_keys,
    )
    return links.select(
        "siret", "id_rna", "match_score", F.lit(FUZZY_NAME).alias("match_method")
    )


def by_address(evidence: Evidence) -> DataFrame:
    """Link unlinked non-profit sites and associations that match one-to-one on the address key."""
    non_profits = evidence.raw_legal_units.filter(
        F.col("categoriejuridiqueunitelegale").startswith(NON_PROFIT_FORMS)
    )
    sites_with_address = evidence.leftovers.sites.filter("ban_key IS NOT NULL")
    sites = filter_by_keys(sites_with_address, non_profits.select("siren"))
    links = _unique_at_address(sites, "siret").join(
        _unique_at_address(evidence.leftovers.associations, "id_rna"), "ban_key"
    )
    return links.select(
        "siret", "id_rna", "ban_key", F.lit(ADDRESS_EXACT).alias("match_method")
    )


def _unique_at_address(df: DataFrame, id_column: str) -> DataFrame:
    id_bounds = df.groupBy("ban_key").agg(
        F.min(id_column).alias(id_column), F.max(id_column).alias("last")
    )
    return id_bounds.filter(F.col(id_column) == F.col("last")).drop("last")


TIERS: Sequence[Tier] = (by_siret, by_siren, by_similar_name, by_address)


def select_best_tier_links(
    evidence: Evidence, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Return each site's links from the first tier that matches it, along with the tier number."""
    tier_links = (
        tier(evidence).select(
            "siret", "id_rna", F.lit(tier_number).alias("tier"), "match_method"
        )
        for tier_number, tier in enumerate(tiers, 1)
    )
    candidates = stage(reduce(DataFrame.union, tier_links).distinct())
    return filter_by_keys(
        candidates, candidates.groupBy("siret").agg(F.min("tier").alias("tier"))
    )


def backtest_link_rules(evidence: Evidence) -> DataFrame:
    """Rerun linking with declared sirets masked, and measure each rule's precision and recall against exact links.

    A link is evaluated if its association has an exact link, and is correct if it points to the same legal unit.
    """
    masked = evidence.registries.associations.withColumn(
        "siret", F.lit(None).cast("string")
    )
    masked_evidence = Evidence(
        replace(evidence.registries, associations=masked), evidence.raw_legal_units
    )
    name_links, address_links = stage_all(
        by_similar_name(masked_evidence), by_address(masked_evidence)
    )
    combined_links = select_best_tier_links(
        masked_evidence, [lambda _: name_links, lambda _: address_links]
    )
    ground_truth = stage(
        by_siret(evidence)
        .select("id_rna", extract_siren("siret").alias("siren"))
        .distinct()
    )
    labelled_ids, labelled_count = stage_with_count(
        ground_truth.select("id_rna").distinct()
    )

    def evaluate_rule(rule_name: str, links: DataFrame) -> DataFrame:
        links = links.select("id_rna", extract_siren("siret").alias("siren"))
        links = skew_join(
            links, labelled_ids.withColumn("judged", F.lit(True)), "id_rna", "left"
        )
        links = skew_join(
            links,
            ground_truth.withColumn("correct", F.lit(True)),
            ["id_rna", "siren"],
            "left",
        )
        return links.select(
            F.lit(rule_name).alias("link_rule"),
            F.lit(labelled_count).cast("long").alias("labelled_ids"),
            F.count("*").alias("proposed_links"),
            F.count("judged").alias("judged_links"),
            F.count("correct").alias("correct_links"),
            F.count_distinct(F.when(F.col("correct"), F.col("id_rna"))).alias(
                "recovered_ids"
            ),
        )

    rules = {
        "link_fuzzy_names": name_links,
        "link_by_address": address_links,
        "link_all_tiers": combined_links,
    }
    return reduce(
        DataFrame.union, (evaluate_rule(*rule) for rule in rules.items())
    ).withColumns(
        {
            "link_precision": F.try_divide("correct_links", "judged_links"),
            "link_recall": F.try_divide("recovered_ids", "labelled_ids"),
        }
    )
