"""Test links, records, statistics and search scores for a few synthetic organisations against hand-computed results."""

import pytest

from orgweave.registry import cascade, cleaning, linking, statistics, unified
from orgweave.search import answers
from orgweave.search.index import SearchIndex
from orgweave.session import create_local_df
from tests.helpers import create_input_df, collect_sorted_tuples

SITE_COLUMNS = (
    "siret",
    "denominationusuelleetablissement",
    "enseigne1etablissement",
    "numerovoieetablissement",
    "indicerepetitionetablissement",
    "typevoieetablissement",
    "libellevoieetablissement",
    "codepostaletablissement",
    "activiteprincipaleetablissement",
    "etatadministratifetablissement",
)
SITES = [
    (
        "11111111100011",
        None,
        " Boulangerie  du Port ",
        "12",
        None,
        "RUE",
        "des  lilas",
        "69001",
        "10.71C",
        "A",
    ),
    ("11111111100029", None, None, "3", "b", "AV", "FOCH", "69001", "10.71C", "F"),
    (
        "222 222 222 00018",
        "Club Tennis",
        None,
        "98",
        None,
        "bd",
        "DIDOT",
        "1500",
        None,
        "A",
    ),
    ("3333", "x", None, None, None, None, None, "75001", None, "A"),
    ("44444444400015", None, None, None, None, None, None, None, "94.99Z", None),
    ("55555555500017", None, None, None, None, "ZZ", "VERTE", "6900X", "62.01Z", "A"),
]
UNIT_COLUMNS = (
    "siren",
    "denominationunitelegale",
    "nomunitelegale",
    "prenom1unitelegale",
)
UNITS = [
    ("111111111", "Port Pain SAS", None, None),
    ("222222222", None, None, None),
    ("444444444", "  ", None, "Ana"),
    ("555555555", None, "Martin", "Zoé"),
]
ASSOCIATIONS = [
    ("W1", "11111111100011"),
    ("W2", "11111111199999"),
    ("W3", "22222222299999"),
    ("W4", "22222222288888"),
    ("W5", "0000000000000"),
    ("W6", "44444444400015"),
    ("W7", "44444444400015"),
    ("W8", "88888888800015"),
]
ADDRESS_COLUMNS = ("numero", "rep", "nom_voie", "code_postal", "lat", "lon")
ADDRESSES = [
    ("12", None, "Rue des Lilas", "69001", 45.5, 4.5),
    ("3", "b", "Avenue Foch", "69001", 45.75, 4.75),
    ("98", None, "Boulevard Didot", "1500", 46.0, 5.0),
    ("98", None, "BOULEVARD  DIDOT", "01500", 46.25, 5.25),
    ("1", None, "Rue X", "75001", 95.0, 2.0),
]


@pytest.fixture(scope="module")
def raw_units(spark):
    return create_input_df(
        spark, "legal_units", (dict(zip(UNIT_COLUMNS, row)) for row in UNITS)
    )


@pytest.fixture(scope="module")
def registries(spark, raw_units):
    sites = (
        dict(zip(SITE_COLUMNS, row), siren=row[0].replace(" ", "")[:9]) for row in SITES
    )
    return cleaning.Registries(
        cleaning.establishments(create_input_df(spark, "establishments", sites)),
        cleaning.legal_units(raw_units),
        cleaning.associations(
            create_input_df(
                spark,
                "associations",
                ({"id": rna_id, "siret": siret} for rna_id, siret in ASSOCIATIONS),
            )
        ),
        cleaning.addresses(
            create_input_df(
                spark,
                "addresses",
                (dict(zip(ADDRESS_COLUMNS, row)) for row in ADDRESSES),
            )
        ),
    )


@pytest.fixture(scope="module")
def rows(registries):
    return unified.records(
        registries, linking.links(registries.sites, registries.associations)
    )


def test_links(registries):
    assert collect_sorted_tuples(
        linking.links(registries.sites, registries.associations).drop(
            "date_publi", "nature"
        )
    ) == [
        ("11111111100011", "W1", 1.0, "SIRET_EXACT"),
        ("11111111100029", "W1", 0.95, "SIREN_EXACT"),
        ("22222222200018", "W3", 0.95, "SIREN_EXACT"),
        ("44444444400015", "W6", 1.0, "SIRET_EXACT"),
        ("44444444400015", "W7", 1.0, "SIRET_EXACT"),
    ]


def test_link_outcomes(registries):
    assert collect_sorted_tuples(
        linking.classify_link_outcomes(registries.sites, registries.associations)
    ) == [
        ("W1", "siret_link", 2),
        ("W2", "shadowed", 0),
        ("W3", "siren_link", 1),
        ("W4", "shadowed", 0),
        ("W5", "no_siret", 0),
        ("W6", "siret_link", 1),
        ("W7", "siret_link", 1),
        ("W8", "unknown_unit", 0),
    ]


def test_unified_rows(rows):
    assert collect_sorted_tuples(
        rows.select("siret", "name", "status", "ban_key", "id_rna", "latitude")
    ) == [
        (
            "11111111100011",
            "BOULANGERIE DU PORT",
            "open",
            "69001_12_RUE DES LILAS",
            "W1",
            45.5,
        ),
        (
            "11111111100029",
            "PORT PAIN SAS",
            "closed",
            "69001_3B_AVENUE FOCH",
            "W1",
            45.75,
        ),
        (
            "22222222200018",
            "CLUB TENNIS",
            "open",
            "01500_98_BOULEVARD DIDOT",
            "W3",
            46.0,
        ),
        (
            "22222222200018",
            "CLUB TENNIS",
            "open",
            "01500_98_BOULEVARD DIDOT",
            "W3",
            46.25,
        ),
        ("44444444400015", "ANA", "unknown", "00000__", "W6", None),
        ("44444444400015", "ANA", "unknown", "00000__", "W7", None),
        ("55555555500017", "ZOÉ MARTIN", "open", "__ZZ VERTE", None, None),
    ]


def test_unique_records_match_deduplicated_unified_rows(registries, rows):
    unique_df = unified.unique_records(registries)
    assert collect_sorted_tuples(unique_df) == collect_sorted_tuples(
        unified.deduplicate_by_siret(rows)
    )
    assert collect_sorted_tuples(
        unique_df.filter("siren IN ('222222222', '444444444')").select(
            "id_rna", "latitude"
        )
    ) == [
        ("W3", 46.0),
        ("W6", None),
    ]


def test_postal_stats_match_for_unified_rows_and_weighted_sites(registries, rows):
    for input_df in (rows, unified.build_weighted_sites(registries)):
        assert collect_sorted_tuples(
            statistics.postal_stats(statistics.activity_totals(input_df))
        ) == [
            ("00000", 2, 2, 0, 0, "94.99Z", 2),
            ("01500", 2, 2, 0, 0, None, None),
            ("69001", 2, 2, 0, 1, "10.71C", 2),
        ]


def test_postal_percentages_round_half_up(spark):
    base_schema = "postal_code string, total_entites long, total_associations long, entreprises_pures long"
    stats_df = create_local_df(
        spark,
        [("69001", 200, 29, 171, 0)],
        f"{base_schema}, etablissements_fermes long",
    )
    assert collect_sorted_tuples(statistics.compute_postal_percentages(stats_df)) == [
        ("69001", 200, 86, 15, 0)
    ]


def test_tier_order_determines_link_precedence(registries, raw_units):
    def link_all_sites(evidence):
        return evidence.registries.sites.selectExpr(
            "siret", "'W0' AS id_rna", "'DECREE' AS match_method"
        )

    evidence = cascade.Evidence(registries, raw_units)
    siret_links = set(
        collect_sorted_tuples(
            cascade.select_best_tier_links(evidence, [cascade.by_siret])
        )
    )
    links_with_fallback = set(
        collect_sorted_tuples(
            cascade.select_best_tier_links(evidence, [cascade.by_siret, link_all_sites])
        )
    )
    assert links_with_fallback == siret_links | {
        (s, "W0", 2, "DECREE")
        for s in ("11111111100029", "22222222200018", "55555555500017")
    }
    reordered_links = collect_sorted_tuples(
        cascade.select_best_tier_links(evidence, [link_all_sites, cascade.by_siret])
    )
    assert {row[1:] for row in reordered_links} == {("W0", 1, "DECREE")}


@pytest.fixture(scope="module")
def search_index(spark):
    names = [
        ("1", "BOULANGERIE DE L'HOTEL", "BOULANGERIE"),
        ("2", "PÂTISSERIE BOULANGÈRE", ""),
        ("3", "GARAGE", "BOULANGERIE X"),
        ("4", "TENNIS CLUB LYON", "TENNIS CLUB"),
    ]
    documents_df = create_local_df(
        spark, names, "siret string, name string, enseigne string"
    )
    return SearchIndex.build(
        documents_df.selectExpr(
            "*", "'' city", "'69001' postal_code", "false is_association"
        )
    )


def make_search_requests(spark, queries):
    return create_input_df(
        spark,
        "api_requests",
        ({"request_id": i, "argument": query} for i, query in enumerate(queries)),
    )


def test_relevance_scores(spark, search_index):
    queries = ["patis", "PÂTIS", "tennis club", "lyon", "boul garage", "boulang", "12"]
    hits = (
        answers.ranked(make_search_requests(spark, queries), search_index)
        .orderBy("request_id", "hit_rank")
        .collect()
    )
    assert [
        (queries[hit.request_id], hit.siret, round(hit.score, 6)) for hit in hits
    ] == [
        ("patis", "2", 1.047222),
        ("PÂTIS", "2", 1.047222),
        ("tennis club", "4", 2.130349),
        ("lyon", "4", 0.745622),
        ("boul garage", "3", 0.922801),
        ("boulang", "1", 0.000001),
        ("boulang", "2", 0.000001),
        ("boulang", "3", 0.000001),
    ]


def test_build_responses_selects_search_mode_per_query(spark, search_index):
    expected = {
        "l'hotel": ["1"],
        "l'hôtel": [],
        "hôtel l": ["1"],
        "otel": [],
        "AND": [],
        "%": [],
        "\xa0": None,
    }
    responses = answers.build_responses(
        make_search_requests(spark, expected), search_index
    ).collect()
    assert {
        row.query: row.results and [hit.siret for hit in row.results]
        for row in responses
    } == expected
