"""Small input tables with a high density of edge cases.

All values are synthetic. They are sampled from small pools, so that ids are duplicated with conflicting values,
joins fan out, ties are common and most columns are often null, blank or malformed.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from orgweave.registry import unified
from tests import odd_archives
from tests.helpers import write_table

START = datetime(2025, 9, 1, tzinfo=UTC)
NAN = float("nan")

SIRENS = [f"{number * 1_010_101:09d}" for number in range(40)]
WORDS = [
    *(
        "Boulangerie",
        "boulanger",
        "BOULANGÈRE",
        "Cafe\u0301",
        "café",
        "Chœur",
        "choeur",
        "du",
        "Port",
        "l'Étoile",
    ),
    *(
        "S.A.",
        "100%",
        "a_b",
        "24/7",
        "OR",
        "NOT",
        "AND",
        "人参",
        "[ND]",
        '"Le"',
        "***",
        "anticonstitutionnellement",
    ),
]
TITLES = [
    "Amicale des anciens de Valmont",
    "AMICALE DES ANCIENS DE VALMOND",
    "Amicale des anciens de Valmont (1)",
    "Amicale des ancien Valmont",
    "Chœur de la vallée",
    "CHOEUR DE LA VALLEE",
    "Chour de la vallee",
    "Les Amis 1",
    "Les Amis1",
]
POSTAL_CODES = [
    "75013",
    "75013",
    "75013",
    "69001",
    " 69001\xa0",
    "69002",
    "1500",
    "",
    None,
    "6900X",
    "750130",
]
NUMBERS = ["1", "1", "2", "02", " 4 ", "6", "0", "123456", "1-3", "", None]
SUFFIXES = [None, None, None, "", "B", "bis", " t "]
STREET_TYPES = ["RUE", "RUE", " rue ", "av", "AVENUE", " ", "ZZ", None]
STREETS = [
    "des Lilas",
    "DES  LILAS",
    "des\tlilas",
    "DES LILLAS",
    "de l'Église",
    "DE L EGLISE",
    "du Cœur",
    "-",
    None,
]
KNOWN_STREETS = [
    "Rue des Lilas",
    "Rue des Lilas",
    "Rue de l'Église",
    "Avenue des Lilas",
    "Rue du Cour",
    "-",
    None,
]
LATITUDES = [
    45.76,
    45.76,
    45.7601,
    45.765,
    45.771,
    45.782,
    45.76,
    4.83,
    0.0,
    -0.004,
    90.0,
    90.1,
    NAN,
    None,
]
LONGITUDES = [
    4.83,
    4.83,
    4.8301,
    4.835,
    4.841,
    4.83,
    45.76,
    -0.004,
    180.0,
    -180.0,
    181.0,
    NAN,
    None,
]
DATES = [
    "1901-07-01",
    "2001-01-05",
    "2020-02-30",
    "05/03/2001",
    "0001-01-01",
    "1677-09-22",
    "2262-04-12",
    None,
]


class RowGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def siret(self) -> str:
        return self.choice(SIRENS) + f"{self.randrange(7):05d}"

    def messy(self, siret: str) -> str | None:
        return self.pick(
            *[siret] * 12, f"{siret[:3]} {siret[3:]}", siret + "\n", siret[1:], "", None
        )

    def name(self) -> str | None:
        words = self.pick(" ", " ", "  ", "\xa0", "\n").join(
            self.choices(WORDS, k=self.randint(1, 3))
        )
        return self.pick(
            words, words, f" {words}\t", self.choice(TITLES), " ", None, None, None
        )

    def instant(self) -> datetime:
        return START + timedelta(
            hours=self.pick(0, 1, 23, 168, 169, 336), minutes=self.pick(0, 0, 1, 2, 59)
        )

    def site(self) -> dict:
        siret = self.siret()
        use_common_address = self.random() < 0.3
        return {
            "siret": self.messy(siret),
            "siren": self.pick(
                *[siret[:9]] * 8, self.choice(SIRENS), f" {siret[:9]}", "", None
            ),
            "etablissementsiege": self.pick(True, False, False, None),
            "denominationusuelleetablissement": self.name(),
            "enseigne1etablissement": self.pick(self.name(), self.name(), "Café"),
            "numerovoieetablissement": (
                "1" if use_common_address else self.choice(NUMBERS)
            ),
            "indicerepetitionetablissement": (
                None if use_common_address else self.choice(SUFFIXES)
            ),
            "typevoieetablissement": (
                "RUE" if use_common_address else self.choice(STREET_TYPES)
            ),
            "libellevoieetablissement": self.choice(STREETS),
            "codepostaletablissement": self.pick(*POSTAL_CODES, "13001"),
            "libellecommuneetablissement": self.pick("Valmont", " le  Havre", "", None),
            "codecommuneetablissement": self.pick("2A004", " 69381 ", None),
            "activiteprincipaleetablissement": self.pick(
                "10.71C", "10.71c ", "94.99Z", "01.11Z", "62.01Z", "", None
            ),
            "etatadministratifetablissement": self.pick(
                "A", "A", "A", "A", "F", "a", None
            ),
            "caractereemployeuretablissement": self.pick("O", "N", None),
        }

    def variant(self, row: dict, other: dict) -> dict:
        """Return a copy of `row` with one random column set to its value in `other`."""
        column = self.choice(list(row))
        return row | {column: other[column]}

    def unit(self) -> dict:
        return {
            "siren": self.pick(*SIRENS[3:], "999999999", f" {SIRENS[1]}", None),
            "denominationunitelegale": self.name(),
            "nomunitelegale": self.pick("Martin", "\xa0", None),
            "prenom1unitelegale": self.pick("Zoé", " Ana ", "", None),
            "categoriejuridiqueunitelegale": self.pick("9220", "9220", "5499", None),
            "categorieentreprise": self.pick("PME", "ETI", "GE", None),
        }

    def association(self) -> dict:
        identifier = f"W{self.randrange(90):09d}"
        declared_siret = self.choice(SIRENS[:14]) + f"{self.randrange(10):05d}"
        return {
            "id": self.pick(*[identifier] * 8, f" {identifier}\xa0", "", None),
            "id_ex": self.pick(
                *[None] * 6, " ", f"{self.randrange(9)}", f" {self.randrange(9)}"
            ),
            "siret": self.pick(
                self.messy(declared_siret),
                self.messy(declared_siret),
                None,
                None,
                "nan",
                "0" * 14,
                "8" * 14,
            ),
            "titre": self.pick(self.choice(TITLES), self.name()),
            "objet": self.name(),
            "adrs_numvoie": self.choice(NUMBERS),
            "adrs_repetition": self.choice(SUFFIXES),
            "adrs_typevoie": self.choice(STREET_TYPES),
            "adrs_libvoie": self.choice(STREETS),
            "adrs_codepostal": self.choice(POSTAL_CODES),
            "adrs_libcommune": self.pick(" Valmont", None),
            "date_publi": self.pick(*DATES, "2001-01-05\n", "2001-1-5"),
            "nature": self.pick("D", "R", None),
        }

    def address(self) -> dict:
        use_plausible_coords = self.random() < 0.85
        return {
            "numero": self.pick(*NUMBERS, "3", "5", "9"),
            "rep": self.choice(SUFFIXES),
            "nom_voie": self.choice(KNOWN_STREETS),
            "code_postal": self.choice(POSTAL_CODES),
            "code_insee": self.pick(" 69381", None),
            "nom_commune": self.pick("Valmont", None),
            "lat": self.choice(LATITUDES[:6] if use_plausible_coords else LATITUDES),
            "lon": self.choice(LONGITUDES[:5] if use_plausible_coords else LONGITUDES),
        }

    def update(self, update_id: int, sites: list[dict]) -> dict:
        change_kind = self.pick("upsert", "upsert", "upsert", "delete", "correction")
        row = self.pick(
            self.choice(sites),
            self.variant(self.choice(sites[:8]), self.site()),
            self.site(),
        )
        values = {"siret": row["siret"]} if change_kind == "delete" else row
        timestamps = {"changed_at": self.instant(), "received_at": self.instant()}
        return {
            "update_id": update_id,
            "change_kind": change_kind,
            **timestamps,
            **values,
        }

    def request(self, request_id: int) -> dict:
        endpoint = self.pick(
            "siret",
            "siret",
            *["search"] * 4,
            "stats",
            "distribution",
            "ping",
            "search_box",
        )
        word = self.choice(WORDS)
        query = self.pick(
            self.name(),
            word,
            word[:4],
            word[1:],
            f"{word[:2]} {word} {word}",
            f"x{word}",
            "\u0301",
        )
        postal_code = self.pick(*POSTAL_CODES, "00000", "01500", "99999", "75013\n")
        argument_by_endpoint = {
            "siret": self.messy(self.siret()),
            "search": query,
            "stats": postal_code,
        }
        return {
            "request_id": request_id,
            "endpoint": endpoint,
            "argument": argument_by_endpoint.get(
                endpoint, self.pick(*argument_by_endpoint.values(), " a ")
            ),
            "dept": self.pick(*[None] * 8, "", " ", "75", " 69", "1", "75013", "all"),
            "postal_code": self.pick(*[None] * 10, "", " ", "75013", "1500 ", "750130"),
            "requested_at": self.instant(),
            "logged_at": self.instant(),
            "duration_ms": self.pick(
                self.uniform(0, 900), self.uniform(0, 90), 500.0, NAN, None
            ),
        }

    def check(self, check_id: int) -> dict:
        return {
            "check_id": check_id,
            "siret": self.siret(),
            "check_kind": self.pick(
                "exists", "absent", "not_null", "equals", "equals", "similar"
            ),
            "field_name": self.pick(
                *unified.COLUMNS,
                *["status", "is_association", "geo_score"] * 6,
                "NAME",
                None,
            ),
            "wanted": self.pick("open", "true", "false", "1.0", "", None),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _make_isolated_pair(generator: RowGenerator, index: int) -> tuple[dict, dict]:
    """Build a site and an association with unique ids, at an address that few other rows share."""
    house_number = str(100 + generator.randrange(40))
    siren = generator.choice(SIRENS[14:])
    site = {
        "siret": f"{siren}{100 + index:05d}",
        "siren": siren,
        "libellevoieetablissement": "Place du Marché",
    }
    site |= {
        "numerovoieetablissement": house_number,
        "codepostaletablissement": "69002",
    }
    association = {
        "id": f"W{100 + index:09d}",
        "adrs_typevoie": "pl",
        "adrs_libvoie": "du marché",
    }
    return site, association | {
        "adrs_numvoie": house_number,
        "adrs_codepostal": "69002",
    }


def tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = RowGenerator(seed)
    sites = [generator.site() for _ in range(300)]
    sites += [
        generator.variant(generator.choice(sites), generator.site()) for _ in range(120)
    ]
    isolated_sites, isolated_associations = zip(
        *(_make_isolated_pair(generator, i) for i in range(30))
    )
    base_tables = {
        "establishments": [*sites, *isolated_sites],
        "legal_units": [generator.unit() for _ in range(60)],
        "associations": [
            *(generator.association() for _ in range(150)),
            *isolated_associations,
        ],
        "addresses": [generator.address() for _ in range(200)],
        "establishment_updates": [generator.update(i, sites) for i in range(200)],
        "api_requests": [generator.request(i) for i in range(600)],
    }
    landing_files = odd_archives.make_landing_files()
    return {name: generator.repeated(rows) for name, rows in base_tables.items()} | {
        "record_checks": [generator.check(i) for i in range(200)],
        "landing_files": landing_files,
        "landing_manifest": odd_archives.make_manifest(landing_files),
    }


def write(folder: Path, seed: int = 0) -> None:
    for name, rows in tables(seed).items():
        write_table(folder, name, rows)
