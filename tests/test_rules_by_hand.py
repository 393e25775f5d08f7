"""Test jobs on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

from datetime import UTC, date, datetime

import pytest

from orgweave import cli, schemas
from tests.helpers import collect_sorted_tuples, write_table

SITE_FIELDS = {
    "name": "denominationusuelleetablissement",
    "sign": "enseigne1etablissement",
    "number": "numerovoieetablissement",
    "kind": "typevoieetablissement",
    "street": "libellevoieetablissement",
    "postal": "codepostaletablissement",
    "town": "codecommuneetablissement",
    "naf": "activiteprincipaleetablissement",
    "state": "etatadministratifetablissement",
    "head": "etablissementsiege",
}
METERS_PER_DEGREE = 111_194.92664


def siren(unit):
    return f"{unit:09d}"


def siret(unit, site_number=1):
    return f"{unit:09d}{site_number:05d}"


def site(unit, site_number=1, **overrides):
    row = {
        "siret": siret(unit, site_number),
        "siren": siren(unit),
        "postal": "69001",
        "state": "A",
    } | overrides
    return {SITE_FIELDS.get(name, name): value for name, value in row.items()}


def make_address(number, street, lat, lon=4.0, postal="69001", town=None):
    return {
        "numero": number,
        "nom_voie": street,
        "lat": lat,
        "lon": lon,
        "code_postal": postal,
        "code_insee": town,
    }


def association(
    rna_id, title=None, number=None, street=None, postal="69001", **overrides
):
    address = {
        "adrs_numvoie": number,
        "adrs_libvoie": street,
        "adrs_codepostal": postal,
    }
    return {"id": rna_id, "titre": title} | address | overrides


def asked(endpoint, *arguments):
    """Build an API request row for each argument, returning every row twice."""
    rows = [
        argument if isinstance(argument, dict) else {"argument": argument}
        for argument in arguments
    ]
    return [
        {"request_id": request_id, "endpoint": endpoint} | row
        for request_id, row in enumerate(rows)
    ] * 2


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        for name in schemas.INPUTS:
            write_table(tmp_path, name, tables.get(name, []))
        assert collect_sorted_tuples(
            cli.discover_jobs()[job](spark, str(tmp_path))
        ) == sorted(expected, key=repr)

    return assert_job_output


def test_validation(check):
    sites = [site(unit, name="Boulangeries") for unit in range(11)]
    sites += [
        site(20, postal="75013", name="Boulangerie"),
        site(999_999_999, 0, postal="x"),
    ]
    check_specs = [("exists", siret(0)), ("exists", siret(50)), ("not_null", siret(50))]
    check(
        "validate_registry",
        [
            *(
                ("unified_rows", 13, 1_000_000, False),
                ("postal_codes", 2, 5_000, False),
            ),
            *(
                ("association_rows", 1, 100_000, False),
                ("located_rows", 0, 5_000_000, False),
            ),
            *(("stats_rows", 2, 5_000, False), ("link_rows", 1, 100_000, False)),
            *(
                ("search_rows", 12, 1_000_000, False),
                ("search_hits", 10, 0, True),
                ("area_total", 1, 0, True),
            ),
            *(("area_associations", 1, 0, True), ("area_top_activity", 0, 0, False)),
            *(
                ("absent_siret", 1, 0, False),
                ("known_records", 1, 0, False),
                ("overall", 10, 0, False),
            ),
        ],
        establishments=sites,
        associations=[association("W1", siret=siret(20))],
        record_checks=[
            {"check_id": n, "check_kind": kind, "siret": key}
            for n, (kind, key) in enumerate(check_specs)
        ],
    )


def test_postal_distribution(check):
    null_fields = (None,) * 4
    check(
        "lookup_postal_distribution",
        [
            *((0, 200, None, "69001", 3, 1, "A"), (1, 200, None, "00000", 1, 0, None)),
            *(
                (2, 404, "POSTAL_NOT_FOUND", *null_fields),
                *(
                    (request_id, 400, "INVALID_FORMAT", *null_fields)
                    for request_id in (3, 4)
                ),
            ),
        ],
        establishments=[
            site(1, naf="B"),
            site(2, naf="A", state="F"),
            site(3),
            site(4, postal=None),
        ],
        associations=[association("W1", siret=siret(3))],
        api_requests=asked("distribution", "69001", "00000", "69002", "69001 ", None),
    )


def test_match_counts(check):
    filtered_requests = {"argument": "pa PAIN", "dept": "1"}, {
        "argument": "pain",
        "dept": "69",
        "postal_code": "1500",
    }
    check(
        "search_match_counts",
        [(0, 2, 1, 1, 0), (1, 2, 2, 1, 1), (2, 1, 2, 0, 0), (3, 1, 0, 0, 0)],
        establishments=[
            site(1, name="Pain", sign="Doré"),
            site(2, name="Pains", postal="1500"),
            site(3, name="Pa"),
        ],
        associations=[association("W1", siret=siret(2))],
        api_requests=asked(
            "search", "dore PAÏ", *filtered_requests, "ain", "pain OR", " "
        ),
    )


def test_spelling_suggestions(check):
    names = ["port", "part", "part", "mars", "mare", "boulangerie"]
    check(
        "search_spelling_suggestions",
        [
            *(("pert", 2, "part", 1), ("marx", 1, "mare", 1), ("porte", 1, "port", 1)),
            *(("bulangeri", 1, "boulangerie", 2), ("bulangri", 1, None, None)),
        ],
        establishments=[site(unit, name=name) for unit, name in enumerate(names)],
        api_requests=asked(
            "search",
            "pert pert",
            "Pert marx",
            "porte",
            "bulangeri bulangri",
            "boul",
            "prt",
        ),
    )


def test_column_profile(spark, tmp_path):
    for name in schemas.REGISTRIES:
        write_table(
            tmp_path,
            name,
            [
                {"siren": value}
                for value in ("b", "b", "B", "B", "", "\u00a0", "𝄞𝄞", None)
            ],
        )
    profile = collect_sorted_tuples(
        cli.discover_jobs()["source_column_profile"](spark, str(tmp_path))
    )
    assert ("legal_units", "siren", 8, 1, 2, 5, 2, "B", 2) in profile
    assert ("addresses", "rep", 8, 8, 0, 0, None, None, None) in profile


def test_links_by_address(check):
    street_number_by_unit = {
        1: "1",
        2: "2",
        3: "2",
        4: "4",
        5: "5",
        6: None,
        7: "1",
        8: "8",
    }
    association_street_numbers = [
        ("W1", "1"),
        ("W1", "1"),
        ("W2", "2"),
        ("W4", "4"),
        ("W44", "4"),
        ("W5", "5"),
        ("W6", None),
        ("W8", "8"),
    ]
    check(
        "link_by_address",
        [(siret(1), "W1", "69001_1_A", "ADDRESS_EXACT")],
        establishments=[
            site(unit, number=number, street="A")
            for unit, number in street_number_by_unit.items()
        ],
        legal_units=[
            {
                "siren": siren(u),
                "categoriejuridiqueunitelegale": "5792" if u == 5 else "9220",
            }
            for u in street_number_by_unit
        ],
        associations=[
            *(
                association(rna_id, None, number, "A")
                for rna_id, number in association_street_numbers
            ),
            association("W8", siret=siret(7)),
        ],
    )


def test_referential_integrity(check):
    sites = [
        site(1, head=True),
        site(1, head=True),
        site(2, head=True),
        site(2, 2, head=True),
        site(3),
    ]
    check(
        "referential_integrity",
        [
            (siren(2), "several_head_offices", 2, 1),
            *((siren(3), "no_unit", 1, 0), (siren(3), "no_head_office", 1, 0)),
            *(
                (siren(4), "no_site", 0, 2),
                (siren(4), "repeated_unit", 0, 2),
                (siren(5), "prefix_mismatch", 1, 1),
            ),
        ],
        establishments=[
            *sites,
            site(6, siren=siren(5), head=True),
            site(7, siren=None),
        ],
        legal_units=[{"siren": siren(unit)} for unit in (1, 2, 4, 4, 5)] + [{}],
    )


def test_area_rollup(check):
    sites = [
        site(1, 1, naf="D", number="1"),
        site(1, 2, naf="C", state="F"),
        site(2, naf="B", siren=None),
    ]
    sites += [site(1, 3, naf="D", postal="69002"), site(3, naf="A", postal="69002")]
    sites += [site(4, postal=""), site(5, postal="x")]
    check(
        "area_rollup",
        [
            *(
                ("postal", "69001", 3, 2, 0, 1, 1, ["B", "C", "D"]),
                ("postal", "69002", 2, 2, 1, 0, 2, ["A", "D"]),
            ),
            *(
                ("postal", "00000", 1, 1, 0, 0, 1, []),
                ("dept", "00", 1, 1, 0, 0, 1, []),
            ),
            *(
                ("dept", "69", 5, 4, 1, 1, 2, ["D", "A", "B"]),
                ("nation", "all", 6, 5, 1, 1, 3, ["D", "A", "B"]),
            ),
        ],
        establishments=sites * 2,
        associations=[association("W1", siret=siret(3))],
        addresses=[make_address("1", None, 45)],
    )


def test_legal_unit_rollup(check):
    sites = [
        site(1, 1, naf="B", name="x"),
        site(1, 2, naf="A", head=True, postal="19000", state="F"),
    ]
    check(
        "legal_unit_rollup",
        [
            (siren(1), 3, 2, 2, siret(1, 2), None, "A", True),
            (siren(2), 1, 1, 0, None, None, None, False),
        ],
        establishments=[
            *sites,
            site(1, 3, head=True, name="y", postal=""),
            site(2, postal="x"),
            site(3, siren=None),
        ],
        associations=[association("W1", siret=siret(1, 9))],
    )


def test_harmonised_addresses(check):
    site_addresses = [
        ("2", None, "Évry"),
        ("002", "b", "evry"),
        ("2", "T", "Evry"),
        ("2", "B", "?"),
    ]
    sites = [
        site(n, number=number, indicerepetitionetablissement=suffix, street=street)
        for n, (number, suffix, street) in enumerate(site_addresses)
    ]
    suffixed_addresses = [
        make_address("2", street, lat) | {"rep": "bis"}
        for street, lat in (("Évry", 46), ("Evry.", 44), ("!", 1))
    ]
    check(
        "geocode_harmonised",
        [
            *((siret(0), "exact", 45, 4), (siret(1), "harmonised", 44, 4)),
            *((siret(2), "none", None, None), (siret(3), "none", None, None)),
        ],
        establishments=sites,
        addresses=[make_address("2", "Évry", 45), *suffixed_addresses],
    )


def test_geocoding_applies_fallbacks_in_order(check):
    site_addresses = [
        ("02", "Haute"),
        ("4", "Haute"),
        ("5", "haute"),
        ("123456", "Haute"),
        ("1", "Unknown"),
    ]
    check(
        "geocode_with_fallback",
        [
            *(
                (siret(0), "address", 42, 8),
                (siret(1), "neighbour", 42, 8),
                (siret(2), "neighbour", 41, 9),
            ),
            *(
                (siret(3), "street", 42, 7),
                (siret(4), "postal", 43, 7),
                (siret(9), "none", None, None),
            ),
        ],
        establishments=[
            *(
                site(n, number=number, street=street)
                for n, (number, street) in enumerate(site_addresses)
            ),
            site(9, postal="", number="1"),
        ],
        addresses=[
            *(
                make_address("2", "Haute", 42, 8),
                make_address("6", "Haute", 43, 6),
                make_address("6", "Haute", 41, 9),
            ),
            *(
                make_address("x", "Haute", 44, 7),
                make_address("1", "Basse", 45, 1),
                make_address("2", None, 1, postal=None),
            ),
        ],
    )


def test_fuzzy_street_matching(check):
    streets = ["Lilas", "Lilus", "LILUS", "Lxxas", "Lxxxs", "?", "Ormes"]
    check(
        "geocode_fuzzy_streets",
        [
            *(("69001", "lilus", 2, "lilas", 1), ("69001", "lxxas", 1, "lilas", 2)),
            *(("69001", "lxxxs", 1, None, None), ("69001", "ormes", 1, None, None)),
        ],
        establishments=[site(1, street=street) for street in streets]
        + [site(2, street="Lilus", postal="")],
        addresses=[
            make_address("1", "Lilos", 45),
            make_address("1", "Lilàs", 45),
            make_address("1", "Ormes", 45, postal="69002"),
        ],
    )


def test_association_geocoding(check):
    check(
        "geocode_associations",
        [
            ("W1", "own_address", 45, 3),
            ("W2", "linked_site", 40, 4),
            ("W3", "none", None, None),
        ],
        establishments=[site(1, number="2", street="A")],
        associations=[
            association("W1", None, "1", "A", siret=siret(1)),
            association("W2", siret=siret(1)),
            association("W3"),
        ],
        addresses=[
            *(
                make_address("1", "A", *coords)
                for coords in ((46, 1), (45, 4), (45, 3))
            ),
            make_address("2", "A", 40),
            make_address(None, None, 1),
        ],
    )


def test_address_conflicts(check):
    check(
        "address_key_conflicts",
        [("69001__", 3, 2, pytest.approx(METERS_PER_DEGREE))],
        addresses=[
            *[make_address(None, None, 45), make_address("1", "A", 45)] * 2,
            make_address(None, None, 46),
        ],
    )


def test_outliers_are_over_20_km_from_lower_median(check):
    latitudes = [44.828125, 45, 45, 45.171875, 45.1875, 45.1875]
    check(
        "coordinate_outliers",
        [("69001", "69001_1_A", 45.1875, 4, pytest.approx(0.1875 * METERS_PER_DEGREE))]
        * 2,
        addresses=[make_address("1", "A", lat) for lat in latitudes]
        + [make_address("1", "A", lat, postal="") for lat in (0, 50)],
    )


def test_address_hub_requires_ten_organisations(check):
    hub_sites = [
        site(unit, number="1", street="A", naf={0: "B", 1: "A"}.get(unit), state="F")
        for unit in range(10)
    ]
    hub_sites += [
        site(0, number="1", street="A", naf="B"),
        site(10, number="1", street="A", siren=None),
    ]
    below_threshold_sites = [
        site(unit % 9, unit, number="2", street="A") for unit in range(20, 40)
    ]
    unnumbered_sites = [site(unit, street="A") for unit in range(50, 70)]
    check(
        "shared_address_hubs",
        [("69001_1_A", 10, 11, 2, "A")],
        establishments=hub_sites + below_threshold_sites + unnumbered_sites,
    )


def make_update(update_id, day, unit, change_kind="upsert", **overrides):
    changed_at = datetime(2025, 9, day, tzinfo=UTC)
    return site(unit, **overrides) | {
        "update_id": update_id,
        "change_kind": change_kind,
        "changed_at": changed_at,
    }


def test_establishment_history(spark, tmp_path):
    updates = [
        make_update(1, 1, 1, naf="A"),
        make_update(3, 2, 1, naf="C"),
        make_update(2, 2, 1, "delete"),
        make_update(0, 3, 1, "delete"),
    ]
    write_table(
        tmp_path,
        "establishment_updates",
        [*updates * 2, make_update(4, 4, 1, naf="C"), make_update(5, 1, 2, "delete")],
    )
    write_table(
        tmp_path, "establishments", [site(1), site(1, naf="B"), site(1, naf="A")]
    )
    rows = (
        cli.discover_jobs()["establishment_history"](spark, str(tmp_path))
        .toArrow()
        .sort_by("version")
        .to_pylist()
    )
    periods = [
        (
            row["naf"],
            *(row[bound] and row[bound].day for bound in ("valid_from", "valid_to")),
        )
        for row in rows
    ]
    assert (
        periods == [("A", None, 2), ("C", 2, 3), ("C", 4, None)]
        and rows[-1]["version"] == 3
    )


def test_turnover_compares_only_week_start_and_end_states(check):
    week_1 = date(2025, 9, 1)
    week_3 = date(2025, 9, 15)
    check(
        "area_site_turnover",
        [
            *(
                (week_1, "69", 4, 0, 1, 0, 1, 2),
                (week_1, "75", 0, 0, 0, 1, 0, 1),
                (week_1, "", 0, 1, 0, 0, 0, 1),
            ),
            *(
                (week_3, "69", 2, 1, 0, 0, 0, 3),
                (week_3, "75", 1, 0, 1, 0, 0, 0),
                (week_3, "", 1, 0, 0, 0, 0, 1),
            ),
        ],
        establishments=[
            site(1),
            site(2),
            site(3),
            site(4),
            site(6, state="F", postal="13001"),
        ],
        establishment_updates=[
            *(
                make_update(1, 1, 1, postal="38000"),
                make_update(2, 7, 1, postal="75001"),
                make_update(3, 15, 1, state="F"),
            ),
            *(
                make_update(4, 2, 2, "delete"),
                make_update(5, 21, 2),
                make_update(6, 2, 3, "delete"),
                make_update(7, 3, 3, postal="69002"),
            ),
            make_update(8, 4, 5, postal="x"),
        ],
    )


def test_duplicate_associations(check):
    transitive_duplicates = [
        association("W4", siret=siret(1)),
        association("W3", siret=siret(1), id_ex="x"),
    ]
    transitive_duplicates += [
        association("W2", "Le Club", id_ex=" x"),
        association("W10", "lé, club"),
    ]
    singleton_specs = enumerate(
        [("Le Club", "69002"), *[("A", ""), ("?", "69001")] * 2], 5
    )
    singletons = [
        association(f"W{n}", title, postal=code, siret="0" * 14, id_ex=" ")
        for n, (title, code) in singleton_specs
    ]
    expected = [(row["id"], "W10", 4) for row in transitive_duplicates] + [
        (row["id"], row["id"], 1) for row in singletons
    ]
    check(
        "duplicate_association_clusters",
        expected,
        associations=[
            *transitive_duplicates,
            *singletons,
            association(None, "Le Club"),
        ],
    )


def test_related_units(check):
    site_specs = [
        (3, "X", "1"),
        (2, "x", "1"),
        (2, "Y", "2"),
        (1, "Y", "2"),
        (4, "X", "2"),
        (5, "Z", ""),
        (6, "Z", ""),
    ]
    check(
        "related_unit_groups",
        [(siren(unit), siren(1), 3) for unit in (1, 2, 3)]
        + [(siren(unit), siren(unit), 1) for unit in range(4, 9)],
        establishments=[
            site(u, sign=trade_name, number=n, street="A")
            for u, trade_name, n in [*site_specs, (7, None, "1"), (8, None, "1")]
        ],
    )


def test_activity_zones_merge_diagonally_adjacent_dense_cells(check):
    cells = {
        "1": (0.005, 0.015),
        "2": (0.015, 0.005),
        "3": (0.025, -0.005),
        "4": (0.035, -0.015),
    }
    check(
        "activity_zones",
        [(0, 1, 3, 0, 1, 2, 6), (1, 0, 3, 0, 1, 2, 6), (3, -2, 3, 3, -2, 1, 3)],
        establishments=[
            site(int(n), k, number=n, state="F" if (n, k) == ("3", 0) else "A")
            for n in cells
            for k in range(3)
        ],
        addresses=[
            make_address(number, None, *coords) for number, coords in cells.items()
        ],
    )


def test_association_records(check):
    rows = [
        association("W1", "a", siret=siret(1)),
        association("W1", "c", date_publi="2020-01-01", objet="x"),
    ]
    rows += [
        association("W1", "b", date_publi="2020-01-01", objet=" y"),
        association("W2"),
        association(None),
    ]
    linked_sites = [
        (siret(1), "SIRET_EXACT", "N", "69001", "open"),
        (siret(1, 2), "SIREN_EXACT", None, "69001", "closed"),
    ]
    location_fields = "69001", None, "69001__", None, None, None
    check(
        "association_records",
        [
            (
                "W1",
                date(2020, 1, 1),
                "B",
                None,
                *location_fields,
                " y",
                None,
                2,
                1,
                linked_sites,
            ),
            ("W2", None, None, None, *location_fields, None, None, 0, 0, []),
        ],
        establishments=[site(1, 2, state="F"), site(1, name="n")] * 2,
        associations=rows * 2,
    )


def test_related_sites(check):
    display_names = {(1, 1): "A", (1, 2): None, (2, 1): "0", (3, 1): None}
    related = [
        ("siren", siren(1), 1, 1),
        ("siren", siren(1), 1, 2),
        ("name", "A", 1, 1),
        ("name", "A", 2, 1),
    ]
    related += [("id_rna", "W1", 1, 1), ("id_rna", "W1", 1, 2), ("id_rna", "W1", 3, 1)]
    check(
        "lookup_related_sites",
        [
            (
                kind,
                key,
                siret(*site_key),
                display_names[tuple(site_key)],
                "69001",
                None,
                "open",
                None,
            )
            for kind, key, *site_key in related
        ],
        establishments=[
            *(site(*site_key, name=name) for site_key, name in display_names.items()),
            site(2, name="a"),
            site(4, name="B"),
        ],
        associations=[
            association("W1", siret=siret(1)),
            association("W1", siret=siret(3)),
        ],
        api_requests=asked("siret", siret(1), siret(1, 2), siret(4) + " ", None),
    )


def test_postal_directory(check):
    names = {5: "?", 2: "ÉA", 3: "EA", 4: "EB", 1: "Z"}
    check(
        "postal_directory",
        [
            ("69001", position, siret(unit), name, "", "", False, "open")
            for position, (unit, name) in enumerate(names.items(), 1)
        ],
        establishments=[
            *(site(unit, name=name) for unit, name in names.items()),
            site(6),
            site(7, name="A", postal="1500"),
        ],
        api_requests=asked("stats", "69001", "1500", "75001"),
    )


def test_link_tier_backtest(check):
    sites = [
        site(1, name="Chorale"),
        site(1, 2, name="Chorale"),
        site(2, name="Tennis", number="2", street="A"),
    ]
    sites += [site(3, name="Judo"), site(4), site(5, number="5", street="A")]
    check(
        "link_tier_backtest",
        [
            ("link_fuzzy_names", 4, 4, 3, 2, 1, 2 / 3, 1 / 4),
            ("link_by_address", 4, 2, 2, 2, 2, 1, 2 / 4),
            ("link_all_tiers", 4, 5, 4, 3, 2, 3 / 4, 2 / 4),
        ],
        establishments=sites,
        legal_units=[
            {"siren": siren(unit), "categoriejuridiqueunitelegale": "9220"}
            for unit in (2, 5)
        ],
        associations=[
            *(
                association("W1", "Chorale", siret=siret(1)),
                association("W2", None, "2", "A", siret=siret(2)),
            ),
            *(association("W3", "Judo"), association("W4", "Tennis", siret=siret(4))),
            association("W5", None, "5", "A", siret=siret(5)),
        ],
    )


def test_postal_code_repair(check):
    reference_streets = [
        ("Rue Haute", "69003"),
        ("Rue Haute", "69002"),
        *[("Basse", "69004")] * 2,
        *[("Rue Haute", "00123")] * 3,
    ]
    check(
        "repair_postal_codes",
        [
            *(
                (siret(1), "00000", "69002", "street", 2, 1),
                (siret(2), None, "69004", "town", 5, 2),
            ),
            *(
                (siret(3), "00123", None, "none", 0, 0),
                (siret(5), "69001", None, "none", 0, 0),
            ),
        ],
        establishments=[
            *(
                site(1, postal="", town="T", kind="rue", street="hauté"),
                site(2, postal="x", town="T"),
            ),
            *(
                site(3, postal="123"),
                site(4, postal="69002", town="U"),
                site(5, town="U"),
            ),
        ],
        addresses=[
            *(
                make_address("1", street, 45, postal=code, town=" T")
                for street, code in [*reference_streets, (None, "69009")]
            ),
            make_address("1", "A", 45, postal="69005", town=""),
        ],
    )
