"""Batch-process logged lookup requests with one join per endpoint instead of one query per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.identifiers import (
    is_postal_code,
    is_siret,
    extract_siren,
    status_label,
)
from orgweave.functions.text import (
    join_words,
    matches,
    null_to_empty,
    or_null,
    strip,
    tidy,
)
from orgweave.operators.joins import skew_join

INVALID_FORMAT = "INVALID_FORMAT"
SIRET_NOT_FOUND = "Siret not found"
POSTAL_NOT_FOUND = "POSTAL_NOT_FOUND"

ADDRESS_TYPE = (
    "struct<number: string, street: string, postal_code: string, city: string,"
    " is_ban_validated: boolean, latitude: double, longitude: double>"
)
RECORD_RESPONSE_SCHEMA = (
    "request_id long, argument string, http_status int, error string, siret string, rna string, name string,"
    f" status string, nature string, categorie_entreprise string, enseigne string, address {ADDRESS_TYPE}"
)

# Columns of the deduplicated records required for site documents.
DOCUMENT_COLUMNS = (
    *(
        "siret",
        "id_rna",
        "name",
        "status",
        "asso_nature",
        "categorie_entreprise",
        "enseigne",
        "addr_num",
    ),
    *(
        "addr_type",
        "addr_street",
        "postal_code",
        "city",
        "is_ban_validated",
        "latitude",
        "longitude",
    ),
)

# Columns of the deduplicated records required for detail cards.
CARD_COLUMNS = (
    *("siret", "name", "status", "addr_num", "addr_type", "addr_street"),
    *("postal_code", "city", "id_rna", "is_ban_validated"),
)


def get_endpoint_requests(request_log: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests for an endpoint, deduplicated by `request_id`."""
    return request_log.filter(F.col("endpoint") == endpoint).dropDuplicates(
        ["request_id"]
    )


def get_requested_sirets(requests: DataFrame) -> DataFrame:
    return requests.selectExpr("argument AS siret")


def documents(records: DataFrame) -> DataFrame:
    """Convert deduplicated records to the nested schema served to consumers."""
    street = join_words("addr_type", "addr_street")
    address = F.struct(
        or_null("addr_num"),
        street,
        "postal_code",
        "city",
        "is_ban_validated",
        "latitude",
        "longitude",
    )
    return records.withColumn("address", address.cast(ADDRESS_TYPE)).selectExpr(
        "siret",
        "id_rna AS rna",
        "name",
        "status",
        "asso_nature AS nature",
        "categorie_entreprise",
        "enseigne",
        "address",
    )


def _build_responses(
    requests: DataFrame,
    payloads: DataFrame,
    key: str,
    is_valid: Column,
    not_found_error: str,
) -> DataFrame:
    """Left join each request's `argument` to the payload's `key`, adding an HTTP status and any error."""
    is_found = F.isnotnull(key)
    request_args = requests.select("request_id", "argument")
    return skew_join(
        request_args, payloads.withColumn("argument", F.col(key)), "argument", "left"
    ).select(
        "request_id",
        "argument",
        F.when(is_found, 200).when(is_valid, 404).otherwise(400).alias("http_status"),
        F.when(is_found, None)
        .when(is_valid, not_found_error)
        .otherwise(INVALID_FORMAT)
        .alias("error"),
        *payloads.columns,
    )


def build_record_responses(requests: DataFrame, site_documents: DataFrame) -> DataFrame:
    """Return the site document or an error for each request. `requests` may be a streaming DataFrame."""
    return _build_responses(
        requests, site_documents, "siret", is_siret("argument"), SIRET_NOT_FOUND
    )


def build_postal_stats_responses(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Return nested postal code statistics or an error for each request."""
    payloads = stats.selectExpr(
        "postal_code AS zone",
        "total_entites",
        "struct(entreprises_pures, total_associations AS associations, etablissements_fermes) AS repartition",
        "struct(top_naf_code AS code, string(NULL) AS libelle, top_naf_count AS count) AS top_naf",
    )
    return _build_responses(
        requests, payloads, "zone", is_postal_code("argument"), POSTAL_NOT_FOUND
    ).drop("argument")


def build_postal_distribution_responses(
    requests: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return a flat postal code summary or an error for each request.

    The total is exposed to clients as `total_active_companies`, although it includes closed sites and associations.
    """
    payloads = stats.selectExpr(
        "postal_code",
        "total_entites AS total_active_companies",
        "total_associations",
        "top_naf_code AS top_activity",
    )
    responses = _build_responses(
        requests, payloads, "postal_code", is_postal_code("argument"), POSTAL_NOT_FOUND
    )
    return responses.drop("argument")


def route_requests(requests: DataFrame) -> DataFrame:
    """Classify each search query as a SIRET lookup, a name search, too short or invalid."""
    queries = requests.select(
        "request_id",
        null_to_empty(strip("argument")).alias("query"),
        or_null(strip("dept")).alias("dept"),
    )
    route = (
        F.when(F.length("query") < 2, "too_short")
        .when(is_siret("query"), "siret")
        .when(matches("query", "[0-9]+"), "invalid")
        .otherwise("text")
    )
    # Users sometimes enter a full postal code in the department field.
    dept = F.when(F.length("dept") == 5, F.substring("dept", 1, 2)).otherwise(
        F.col("dept")
    )
    dept_filter = F.when(F.col("route") == "text", dept).alias("dept_filter")
    return queries.withColumn("route", route).select(
        "request_id", "query", "route", dept_filter
    )


def build_detail_cards(records: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the detail page fields for each site, enriched with its postal code statistics."""
    area_stats = stats.selectExpr(
        "postal_code", "total_entites AS area_total", "top_naf_code AS area_top_naf"
    )
    return skew_join(records, area_stats, "postal_code", "left").select(
        "siret",
        "name",
        status_label("status").alias("status_label"),
        join_words("addr_num", "addr_type", "addr_street").alias("address_line"),
        "postal_code",
        "city",
        "id_rna",
        "is_ban_validated",
        "area_total",
        "area_top_naf",
    )


def get_requested_keys(request_log: DataFrame) -> DataFrame:
    """Return the distinct (key_kind, key_value) pairs that the requests look up in the unified table."""
    endpoint = F.col("endpoint")
    argument = F.col("argument")
    siret = F.when((endpoint == "siret") & is_siret(argument), argument)
    keys = {
        "siret": siret,
        "siren": extract_siren(siret),
        "postal_code": F.when(
            endpoint.isin("stats", "distribution") & is_postal_code(argument), argument
        ),
        "name": F.when(endpoint == "search", tidy(argument)),
    }
    return (
        request_log.withColumns(keys)
        .unpivot([], list(keys), "key_kind", "key_value")
        .dropna()
        .distinct()
    )
