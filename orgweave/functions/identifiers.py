"""Clean and validate site ids (siret), legal-unit ids (siren), postal codes and status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgweave.functions.text import (
    ColumnOrName,
    as_column,
    matches,
    null_to_empty,
    strip,
)

PLACEHOLDER_POSTAL_CODE = "00000"
PLACEHOLDER_SIRET = "0" * 14

# All two-digit postal code prefixes, plus the empty string for sites without a postal code.
DEPARTMENTS = ["", *(f"{number:02d}" for number in range(100))]

# Placeholders that association exports use for a missing siret.
UNDECLARED_SIRETS = ["", "nan", "0" * 13]


def is_siret(text: ColumnOrName) -> Column:
    return matches(text, "[0-9]{14}")


def is_postal_code(text: ColumnOrName) -> Column:
    return matches(text, "[0-9]{5}")


def extract_digits(text: ColumnOrName) -> Column:
    """Keep only ASCII digits. Most ids are already all digits, and a regex check is cheaper than a replace."""
    column = as_column(text)
    return F.when(column.rlike(r"\A[0-9]*\z"), column).otherwise(
        F.regexp_replace(column, "[^0-9]+", "")
    )


def clean_siret(text: ColumnOrName) -> Column:
    """Return the digits if there are exactly 14, otherwise null. The check digit is not validated."""
    siret = extract_digits(text)
    return F.when(F.length(siret) == 14, siret)


def declared_siret(text: ColumnOrName) -> Column:
    """Trim an association's declared siret and convert placeholder values to null."""
    siret = strip(text)
    return F.when(~siret.isin(UNDECLARED_SIRETS), siret)


def extract_siren(siret: ColumnOrName) -> Column:
    return F.substring(siret, 1, 9)


def clean_postal_code(name: str) -> Column:
    """Zero-pad a postal code to five digits. Missing codes become '00000' and malformed codes become null."""
    is_repairable = matches(name, r"(?U)\s*[0-9]{0,5}\s*")
    return F.when(is_postal_code(name), F.col(name)).when(
        is_repairable, F.lpad(null_to_empty(extract_digits(name)), 5, "0")
    )


def has_postal_code(name: str) -> Column:
    """Check that a cleaned postal code is not the placeholder. Null codes yield null, so filters drop them."""
    return F.col(name) != PLACEHOLDER_POSTAL_CODE


def dept_of(postal_code: ColumnOrName) -> Column:
    return null_to_empty(F.substring(postal_code, 1, 2))


def decode_status(name: str) -> Column:
    status_code = F.col(name)
    return (
        F.when(status_code == "A", "open")
        .when(status_code == "F", "closed")
        .otherwise("unknown")
    )


def status_label(name: str) -> Column:
    """Map a decoded status to its display label."""
    status = F.col(name)
    return (
        F.when(status == "open", "ACTIF")
        .when(status == "closed", "FERMÉ")
        .otherwise(status)
    )
