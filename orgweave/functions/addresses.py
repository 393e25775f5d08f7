"""Street type normalization and address join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgweave.functions.text import ColumnOrName, strip

# Maps French postal abbreviations of street types to their full forms.
STREET_TYPES = {
    "ALL": "ALLEE",
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BD": "BOULEVARD",
    "BLVD": "BOULEVARD",
    "CAR": "CARREFOUR",
    "CHE": "CHEMIN",
    "CHS": "CHAUSSEE",
    "COR": "CORNICHE",
    "CRS": "COURS",
    "DOM": "DOMAINE",
    "DSC": "DESCENTE",
    "ECA": "ECART",
    "ESP": "ESPLANADE",
    "FG": "FAUBOURG",
    "GR": "GRANDE RUE",
    "HAM": "HAMEAU",
    "HLE": "HALLE",
    "IMP": "IMPASSE",
    "LD": "LIEU DIT",
    "LOT": "LOTISSEMENT",
    "MAR": "MARCHE",
    "MTE": "MONTEE",
    "PAS": "PASSAGE",
    "PL": "PLACE",
    "PLN": "PLAINE",
    "PLT": "PLATEAU",
    "PRO": "PROMENADE",
    "PRV": "PARVIS",
    "QUA": "QUARTIER",
    "RES": "RESIDENCE",
    "RLE": "RUELLE",
    "ROC": "ROCADE",
    "RPT": "ROND POINT",
    "RTE": "ROUTE",
    "SEN": "SENTIER",
    "SQ": "SQUARE",
    "TPL": "TERRE PLEIN",
    "TRA": "TRAVERSE",
    "VLA": "VILLA",
    "VLGE": "VILLAGE",
    "VOI": "VOIE",
    "ZA": "ZONE ARTISANALE",
    "ZI": "ZONE INDUSTRIELLE",
}


def expand_street_type(text: ColumnOrName) -> Column:
    """Trim and uppercase a street type and expand its abbreviation. Unknown types pass through."""
    street_type = F.upper(strip(text))
    abbreviation_map = F.str_to_map(
        F.lit(",".join(f"{abbr}:{full}" for abbr, full in STREET_TYPES.items()))
    )
    return F.coalesce(F.try_element_at(abbreviation_map, street_type), street_type)


def format_street_line(street_type: ColumnOrName, street_name: ColumnOrName) -> Column:
    """Format a cleaned street type and name as in the address registry, e.g. 'RUE DES LILAS'. Never returns null."""
    return F.trim(F.concat_ws(" ", street_type, street_name))


def address_key(
    postal_code: ColumnOrName,
    house_number: ColumnOrName,
    suffix: ColumnOrName,
    street: ColumnOrName,
) -> Column:
    """The join key of cleaned address parts, such as '69001_3B_AVENUE FOCH'. Nulls count as empty."""
    separator = F.lit("_")
    return F.concat_ws(
        "", postal_code, separator, house_number, suffix, separator, street
    )
