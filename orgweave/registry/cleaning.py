"""Clean and normalise raw registry data. All cleaning rules are row-level, so none requires a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions import geo
from orgweave.functions.addresses import (
    address_key,
    expand_street_type,
    format_street_line,
)
from orgweave.functions.dates import parse_date
from orgweave.functions.identifiers import (
    clean_postal_code,
    clean_siret,
    decode_status,
    extract_digits,
    has_postal_code,
)
from orgweave.functions.text import null_to_empty, or_null, strip, strip_spaces, tidy

SITE_COLUMNS = [
    "siret",
    "siren",
    "name_etab",
    "enseigne",
    "addr_num",
    "addr_rep",
    "addr_type",
    "addr_street",
    "postal_code",
    "city",
    "commune_id",
    "naf",
    "status",
    "ban_key",
    "etablissementsiege",
    "caractereemployeuretablissement",
]


@dataclass(frozen=True)
class Registries:
    """The four cleaned registries. Each row of `sites` is an establishment."""

    sites: DataFrame
    units: DataFrame
    associations: DataFrame
    addresses: DataFrame

    def with_sites(self, sites: DataFrame) -> "Registries":
        """Return a copy with `sites` replaced. Each siret's records are independent of other sirets' rows."""
        return replace(self, sites=sites)


def _has_valid_siret() -> Column:
    return F.length(extract_digits("siret")) == 14


@cache
def _site_cleaning_rules() -> dict[str, Column]:
    return {
        "siret": extract_digits("siret"),
        "name_etab": tidy("denominationusuelleetablissement"),
        "enseigne": tidy("enseigne1etablissement"),
        "addr_num": null_to_empty(strip("numerovoieetablissement")),
        "addr_rep": null_to_empty(F.upper(strip("indicerepetitionetablissement"))),
        "addr_type": expand_street_type("typevoieetablissement"),
        "addr_street": tidy("libellevoieetablissement"),
        "postal_code": clean_postal_code("codepostaletablissement"),
        "city": tidy("libellecommuneetablissement"),
        "commune_id": null_to_empty(strip("codecommuneetablissement")),
        "naf": tidy("activiteprincipaleetablissement"),
        "status": decode_status("etatadministratifetablissement"),
    }


def site_address_key() -> Column:
    """Build a site's `ban_key` from its cleaned address columns."""
    return address_key(
        "postal_code",
        "addr_num",
        "addr_rep",
        format_street_line("addr_type", "addr_street"),
    )


def establishments(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop establishments without a valid siret, normalise the rest and add `ban_key`; `keep` columns pass through."""
    cleaned = raw.filter(_has_valid_siret()).withColumns(_site_cleaning_rules())
    return cleaned.withColumn("ban_key", site_address_key()).selectExpr(
        *SITE_COLUMNS, *keep
    )


def with_clean_siret(raw: DataFrame) -> DataFrame:
    """Clean only the siret, so raw establishments can be filtered before the more expensive rules run."""
    return raw.withColumn("siret", _site_cleaning_rules()["siret"])


def updates(raw: DataFrame) -> DataFrame:
    """Clean a change feed with the same rules as the snapshot. Duplicate deliveries are not removed."""
    with_delete_flag = raw.withColumn("is_deleted", F.col("change_kind") == "delete")
    return establishments(
        with_delete_flag, keep=["update_id", "changed_at", "is_deleted"]
    )


def has_full_address() -> Column:
    """Check that a cleaned site's address identifies a single building, so its address key is safe to match on."""
    return (
        (F.col("addr_num") != "")
        & F.isnotnull("addr_street")
        & has_postal_code("postal_code")
    )


def legal_units(raw: DataFrame) -> DataFrame:
    """Derive each legal unit's display name: the organisation name, falling back to the owner's full name."""
    organisation_name = or_null(strip_spaces("denominationunitelegale"))
    person_name = or_null(
        strip_spaces(F.concat_ws(" ", "prenom1unitelegale", "nomunitelegale"))
    )
    display_name = F.upper(F.coalesce(organisation_name, person_name))
    return raw.filter("siren IS NOT NULL").select(
        "siren", display_name.alias("nom_ul"), "categorieentreprise"
    )


@cache
def _association_cleaning_rules() -> dict[str, Column]:
    return {
        "id_rna": strip("id"),
        "siret": clean_siret("siret"),
        "titre_clean": tidy("titre"),
        "date_publi": parse_date("date_publi"),
        "adrs_numvoie": null_to_empty(strip("adrs_numvoie")),
        "adrs_typevoie": expand_street_type("adrs_typevoie"),
        "adrs_libvoie": tidy("adrs_libvoie"),
        "adrs_codepostal": clean_postal_code("adrs_codepostal"),
    }


def associations(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise every association row and add `ban_key`; `keep` columns pass through."""
    suffix = F.upper(strip("adrs_repetition"))
    street = format_street_line("adrs_typevoie", "adrs_libvoie")
    ban_key = address_key("adrs_codepostal", "adrs_numvoie", suffix, street)
    cleaned = raw.withColumns(_association_cleaning_rules()).withColumn(
        "ban_key", ban_key
    )
    return cleaned.selectExpr(
        *_association_cleaning_rules(), "adrs_libcommune", "nature", "ban_key", *keep
    )


@cache
def _address_cleaning_rules() -> dict[str, Column]:
    return {
        "numero": null_to_empty(strip("numero")),
        "rep": null_to_empty(F.upper(strip("rep"))),
        "nom_voie": tidy("nom_voie"),
        "code_postal": clean_postal_code("code_postal"),
        "nom_commune": tidy("nom_commune"),
    }


def addresses(raw: DataFrame) -> DataFrame:
    """Drop addresses without valid coordinates, normalise the rest and add the same address key as the sites."""
    cleaned = raw.filter(geo.has_valid_coordinates("lat", "lon")).withColumns(
        _address_cleaning_rules()
    )
    return cleaned.withColumn(
        "ban_key", address_key("code_postal", "numero", "rep", "nom_voie")
    )


def get_rejected_establishments(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `establishments`, with all original columns and a `reason`."""
    reason = F.when(F.isnull("siret"), "missing_siret").when(
        ~_has_valid_siret(), "invalid_siret"
    )
    return raw.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_rejected_legal_units(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `legal_units`, with all original columns and a `reason`."""
    return raw.filter("siren IS NULL").withColumn("reason", F.lit("missing_siren"))


def get_rejected_addresses(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `addresses`, with all original columns and a `reason`."""
    reason = F.when(
        geo.is_missing("lat") | geo.is_missing("lon"), "missing_coordinates"
    ).when(~geo.has_valid_coordinates("lat", "lon"), "coordinates_out_of_range")
    return raw.withColumn("reason", reason).filter("reason IS NOT NULL")


def count_street_types(
    raw_establishments: DataFrame, raw_associations: DataFrame
) -> DataFrame:
    """Return each raw street type with its expansion and row count, to identify unmapped abbreviations."""
    raw_types = raw_establishments.selectExpr(
        "typevoieetablissement AS raw_type"
    ).union(raw_associations.select("adrs_typevoie"))
    counts = raw_types.dropna().groupBy("raw_type").agg(F.count("*").alias("row_count"))
    return counts.select(
        "raw_type", expand_street_type("raw_type").alias("street_type"), "row_count"
    )
