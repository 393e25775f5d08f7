"""Schemas of the input tables. Identifiers are strings to preserve leading zeros."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from (name, type) pairs. A bare name defaults to `StringType`."""
    fields = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(name, dtype) for name, dtype in fields])


ESTABLISHMENTS = _build_schema(
    "siret",
    "siren",
    ("etablissementsiege", BooleanType()),
    "denominationusuelleetablissement",
    "enseigne1etablissement",
    "numerovoieetablissement",
    "indicerepetitionetablissement",
    "typevoieetablissement",
    "libellevoieetablissement",
    "codepostaletablissement",
    "libellecommuneetablissement",
    "codecommuneetablissement",
    "activiteprincipaleetablissement",
    "nomenclatureactiviteprincipaleetablissement",
    "trancheeffectifsetablissement",
    "etatadministratifetablissement",
    "caractereemployeuretablissement",
)

LEGAL_UNITS = _build_schema(
    "siren",
    "denominationunitelegale",
    "nomunitelegale",
    "prenom1unitelegale",
    "categoriejuridiqueunitelegale",
    "categorieentreprise",
)

ASSOCIATIONS = _build_schema(
    "id",
    "id_ex",
    "siret",
    "titre",
    "titre_court",
    "objet",
    "adrs_numvoie",
    "adrs_repetition",
    "adrs_typevoie",
    "adrs_libvoie",
    "adrs_codepostal",
    "adrs_libcommune",
    "date_publi",
    "nature",
    "groupement",
)

ADDRESSES = _build_schema(
    "numero",
    "rep",
    "nom_voie",
    "code_postal",
    "code_insee",
    "nom_commune",
    ("lat", FloatType()),
    ("lon", FloatType()),
)

ESTABLISHMENT_UPDATES = _build_schema(
    ("update_id", LongType()),
    "change_kind",
    ("changed_at", TimestampType()),
    ("received_at", TimestampType()),
    *((field.name, field.dataType) for field in ESTABLISHMENTS),
)

API_REQUESTS = _build_schema(
    ("request_id", LongType()),
    "endpoint",
    "argument",
    "dept",
    "postal_code",
    ("requested_at", TimestampType()),
    ("logged_at", TimestampType()),
    ("duration_ms", DoubleType()),
)

RECORD_CHECKS = _build_schema(
    ("check_id", LongType()), "siret", "check_kind", "field_name", "wanted"
)

LANDING_FILES = _build_schema(
    "file_name", "registry", ("landed_at", TimestampType()), ("payload", BinaryType())
)

LANDING_MANIFEST = _build_schema(
    "file_name",
    "registry",
    ("min_bytes", LongType()),
    ("announced_bytes", LongType()),
    "recorded_md5",
)

REGISTRIES = {
    "establishments": ESTABLISHMENTS,
    "legal_units": LEGAL_UNITS,
    "associations": ASSOCIATIONS,
    "addresses": ADDRESSES,
}

INPUTS = {
    **REGISTRIES,
    "establishment_updates": ESTABLISHMENT_UPDATES,
    "api_requests": API_REQUESTS,
    "record_checks": RECORD_CHECKS,
    "landing_files": LANDING_FILES,
    "landing_manifest": LANDING_MANIFEST,
}
