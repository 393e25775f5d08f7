"""Tests that jobs shuffle and materialize only the rows they need. All names and ids are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orgweave.operators import joins, membership, minhash, ranking
from orgweave.plans import linkage, load, refresh, serving, validate
from orgweave.plans.inputs import Inputs
from orgweave.registry import linking, unified
from orgweave.search import answers, index
from orgweave.session import create_local_df
from orgweave.sources import scratch, tables
from orgweave.warehouse import Warehouse
from tests.helpers import (
    configured,
    get_initial_plans,
    count_parquet_rows,
    collect_sorted_tuples,
    write_table,
)

NUM_SITES = 300


@pytest.fixture
def plain_dir(tmp_path) -> str:
    """Write sites with a legal unit and an address each. One siret is duplicated; an association declares another."""
    site_address = {
        "codepostaletablissement": "69001",
        "libellevoieetablissement": "VERTE",
    }
    ids = [*zip(range(NUM_SITES), range(NUM_SITES)), (7, 2)]
    sites = (
        {
            "siret": f"{n:09d}00011",
            "siren": f"{m:09d}",
            "numerovoieetablissement": str(m),
        }
        for n, m in ids
    )
    write_table(tmp_path, "establishments", (site | site_address for site in sites))
    write_table(
        tmp_path,
        "legal_units",
        ({"siren": f"{n:09d}", "nomunitelegale": f"N{-n}"} for n in range(NUM_SITES)),
    )
    write_table(tmp_path, "associations", [{"id": "W1", "siret": "00000000200011"}])
    street = {"code_postal": "69001", "nom_voie": "VERTE", "lon": 4.0}
    write_table(
        tmp_path,
        "addresses",
        (street | {"numero": str(n), "lat": 50 - n / 100} for n in range(NUM_SITES)),
    )
    write_table(tmp_path, "establishment_updates", [])
    return str(tmp_path)


@pytest.fixture
def joined(spark, monkeypatch) -> list:
    """Record the left side, right side and join keys of every DataFrame.join call made during the test."""
    join_calls, df_class = [], type(spark.range(0))
    original_join = df_class.join

    def spy_join(left, right, on, how=None):
        join_calls.append((left, right, on))
        return original_join(left, right, on, how)

    monkeypatch.setattr(df_class, "join", spy_join)
    return join_calls


@pytest.mark.parametrize("most_words, most_others", [(2**20, 20), (4, 10_000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_others
):
    monkeypatch.setattr(membership, "MOST_WORDS", most_words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    keys = df.filter("id IS NULL OR id % 10 = 0")
    candidates = set(collect_sorted_tuples(membership.prefilter_by_keys(df, keys)))
    assert (
        candidates >= set(collect_sorted_tuples(keys))
        and len(candidates) <= 1_000 + most_others
    )
    assert membership.prefilter_by_keys(df, keys.limit(0)).isEmpty()


def test_large_table_is_bucketed_and_sorted_without_shuffle(spark, tmp_path, written):
    num_rows = 2 * tables.ROWS_PER_FILE * spark.sparkContext.defaultParallelism
    table = tables.Table(spark, str(tmp_path), tables.Layout("id"))
    with configured(spark, {tables.BUCKETS_SETTING: "2"}):
        table.publish(spark.range(num_rows, 0, -1), size=num_rows)
    assert "Exchange" not in get_initial_plans(*written) and table.counts() == {
        "rows": num_rows
    }
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        all(ids == sorted(ids) for ids in ids_per_file)
        and sum(map(len, ids_per_file)) == num_rows
    )
    matched_df = table.holding(spark.range(7, 8))
    assert (
        collect_sorted_tuples(matched_df) == [(7,)]
        and count_parquet_rows(matched_df.inputFiles()) < 0.6 * num_rows
    )


def test_lookup_prefilters_rows_before_join(spark, joined):
    df = spark.range(5_000).selectExpr(
        "string(id) AS siret", "'W1' AS id_rna", "45.0 AS latitude"
    )
    table = Warehouse(spark).unified
    expected_df = df.filter("endswith(siret, '00')")
    table.replace(df)
    assert collect_sorted_tuples(
        table.look_up(expected_df.select("siret"))
    ) == collect_sorted_tuples(expected_df)
    assert max(left.count() for left, _, _ in joined) < 100


def test_related_sites_lookup_reads_requests_once_and_is_exact_without_prefilter(
    spark, plain_dir, written, monkeypatch
):
    duplicate_siret = "00000000700011"
    declared_siret = "00000000200011"
    lookups = [
        (1, duplicate_siret),
        (1, duplicate_siret),
        (2, duplicate_siret),
        (3, None),
        (4, ""),
        (5, "99999999900000"),
    ]
    requests = [
        {"request_id": request_id, "endpoint": "siret", "argument": siret}
        for request_id, siret in lookups
    ]
    write_table(Path(plain_dir), "api_requests", requests)
    output_dir = load.published(spark, plain_dir, None).root
    # Simulate saturated Bloom filters, which pass every row.
    monkeypatch.setattr(membership, "_bits", lambda _: F.lit(0).cast("long"))
    related_df = serving.lookup_related_sites(spark, plain_dir, output_dir)
    assert collect_sorted_tuples(
        related_df.select("key_kind", "key_value", "siret", "name")
    ) == [
        ("id_rna", "W1", declared_siret, "N-2"),
        ("id_rna", "W1", duplicate_siret, "N-7"),
        ("name", "N-7", duplicate_siret, "N-7"),
        ("siren", "000000007", duplicate_siret, "N-7"),
    ]
    assert "LeftSemi" not in get_initial_plans(related_df)
    (request_keys_df,) = (
        df for df in written if any("api_requests" in file for file in df.inputFiles())
    )
    assert request_keys_df.columns == ["siret"]
    write_table(Path(plain_dir), "api_requests", [])
    assert serving.lookup_related_sites(spark, plain_dir, output_dir).isEmpty()


def test_numbered_rows_are_not_reshuffled(spark):
    df = ranking.add_row_numbers(
        spark.range(100).selectExpr("id % 2 AS key", "id"), "key", ["id"], "position"
    )
    assert "hashpartitioning" not in get_initial_plans(df)
    assert all(position == row_id // 2 + 1 for _, row_id, position in df.collect())


def test_load_does_not_materialize_cleaned_registries(
    spark, plain_dir, written, stop_at
):
    with stop_at("link_associations"):
        validate.validate_registry(spark, plain_dir)
    assert not [df for df in written if "ban_key" in df.columns]


def test_unmatched_texts_are_not_materialized_per_lsh_band(spark, written):
    left, right = (
        spark.range(start, start + 200).selectExpr("md5(string(id)) AS text")
        for start in (0, 199)
    )
    assert minhash.find_similar_texts(left, right, 0.8).count() == 1
    assert max(df.count() for df in written) == 400


def test_replace_sites_prefilters_rows_before_join(spark, joined):
    df = spark.range(5_000).selectExpr(
        "string(id) AS siret", "'W1' AS id_rna", "45.0 AS latitude"
    )
    table = Warehouse(spark).unified
    updates_df = df.filter("siret = '7'").withColumn("id_rna", F.lit("W2"))
    table.replace(df)
    table.replace_sites(updates_df.select("siret"), updates_df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        df.filter("siret != '7'").union(updates_df)
    )
    assert max(left.count() for left, _, _ in joined) < 20


def test_refresh_joins_only_addresses_of_updated_sites(
    spark, plain_dir, tmp_path, joined
):
    load.search_index(spark, plain_dir, str(tmp_path / "output"))
    joined.clear()
    assert refresh.refresh_search_index(
        spark, plain_dir, str(tmp_path / "output")
    ).isEmpty()
    assert (
        max(right.count() for _, right, join_keys in joined if "ban_key" in join_keys)
        == 0
    )


def test_intermediate_results_use_zstd_compression(spark):
    (file,) = scratch.stage(spark.range(10).coalesce(1)).inputFiles()
    assert (
        pq.read_metadata(file.removeprefix("file://"))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_only_keyed_tables_use_zstd_compression(spark, tmp_path):
    for codec, layout in {
        "SNAPPY": tables.Layout(),
        "ZSTD": tables.Layout("id"),
    }.items():
        table = tables.Table(spark, str(tmp_path / codec), layout).publish(
            spark.range(1).coalesce(1)
        )
        (file,) = table.read().inputFiles()
        assert (
            pq.read_metadata(file.removeprefix("file://"))
            .row_group(0)
            .column(0)
            .compression
            == codec
        )


def test_skew_join_routing_key_fits_in_two_bytes(spark, joined):
    assert (
        joins.skew_join(spark.range(1_000), spark.range(1_000), "id").count() == 1_000
    )
    assert joined[0][0].filter("_route NOT BETWEEN 0 AND 65535").isEmpty()


def test_linking_joins_only_sites_of_declared_legal_units(spark, plain_dir, joined):
    inputs = Inputs(spark, plain_dir)
    links = linking.get_distinct_links(inputs.sites(), inputs.associations())
    assert collect_sorted_tuples(links) == [
        ("00000000200011", "W1", "SIRET_EXACT"),
        ("00000000700011", "W1", "SIREN_EXACT"),
    ]
    assert max(left.count() for left, _, _ in joined) < 10


@pytest.fixture
def bakeries(spark) -> index.SearchIndex:
    """Build a search index of 1,000 bakeries. The last has the shortest name, and every fourth is an association."""
    documents = spark.range(1_000).selectExpr(
        "lpad(id, 14, '0') AS siret",
        "if(id = 999, 'BOULANGERIE', concat('BOULANGERIE N-', id)) AS name",
        "if(id BETWEEN 500 AND 514, 'PAIN & SEL, PAIN & SEL', '') AS enseigne",
        "'' AS city",
        "if(id % 2 = 0, '69001', '69002') AS postal_code",
        "id % 4 = 0 AS is_association",
    )
    return index.SearchIndex.build(documents)


def make_search_requests(spark, searches):
    rows = [(request_id, *search) for request_id, search in enumerate(searches)]
    return create_local_df(
        spark, rows, "request_id long, argument string, dept string, postal_code string"
    )


def make_prefix_searches(word: str) -> list[tuple]:
    filters = (None, None), ("69", None), (None, "69001")
    return [
        (word[:length], *area_filter)
        for length in range(1, len(word) + 1)
        for area_filter in filters
    ]


def max_join_input_rows(join_calls: list) -> int:
    return max(
        side.count() for left, right, _ in list(join_calls) for side in (left, right)
    )


def test_ranking_joins_only_top_k_candidates(spark, bakeries, joined):
    searches = make_prefix_searches("boulangerie")
    hits = answers.ranked(make_search_requests(spark, searches), bakeries).select(
        "request_id", "hit_rank", "siret"
    )
    assert sorted(collect_sorted_tuples(hits)) == [
        (request_id, rank, f"{site_id:014d}")
        for request_id, (_, _, postal_code) in enumerate(searches)
        for rank, site_id in enumerate(
            range(0, 20, 2) if postal_code else [999, *range(9)], 1
        )
    ]
    assert max_join_input_rows(joined) < bakeries.document_count


def test_match_counts_are_aggregated_before_joining_requests(spark, bakeries, joined):
    expected = {
        search: (1, 1_000, 500 if search[2] else 1_000, 250)
        for search in make_prefix_searches("boulangerie")
    }
    expected |= {
        ("sel boul pain", None, "69001"): (3, 15, 8, 4),
        ("boul boulangerie boul", "75", None): (3, 1_000, 0, 0),
        ("pain sel", "75", "69001"): (2, 15, 0, 0),
        ("999 99 n", None, None): (3, 0, 0, 0),
    }
    counts = answers.count_matches(make_search_requests(spark, expected), bakeries)
    assert sorted(collect_sorted_tuples(counts)) == [
        (request_id, *row) for request_id, row in enumerate(expected.values())
    ]
    assert max_join_input_rows(joined) < bakeries.document_count / 10


def test_literal_searches_join_only_candidate_texts(spark, bakeries, joined):
    searches = [
        ("pain & sel", None, None),
        ("pain & sel", None, "69002"),
        ("x-1", None, None),
    ]
    responses = (
        answers.build_responses(make_search_requests(spark, searches), bakeries)
        .orderBy("request_id")
        .collect()
    )
    hit_ids = [[int(hit.siret) for hit in response.results] for response in responses]
    assert hit_ids == [list(range(500, 510)), list(range(501, 515, 2)), []]
    assert max_join_input_rows(joined) < bakeries.document_count / 4


def test_prefilter_computes_derived_key_once(spark):
    df = spark.range(100).selectExpr("md5(string(id)) AS key")
    assert (
        get_initial_plans(membership.prefilter_by_keys(df, df.limit(3))).count("md5(")
        == 1
    )


def test_fuzzy_name_linking_materializes_few_site_addresses(spark, plain_dir, written):
    linkage.link_fuzzy_names(spark, plain_dir)
    assert max(df.count() for df in written if "ban_key" in df.columns) < NUM_SITES / 10
