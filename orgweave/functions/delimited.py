"""Parse delimited text into records and fields.

`from_csv` applies one schema to all rows and does not expose a record's field count. Here each file has its own
header, and records with too many fields must be distinguished from those with too few.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgweave.functions.text import matches

# Strings that represent missing values in spreadsheet and dataframe exports.
NULL_MARKERS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_NUMBER = (
    r"\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*"
)


def split_records(text: Column, separator: str) -> Column:
    """Split text into non-blank records on LF or CRLF, preserving line breaks inside quoted fields."""
    record_pattern = (
        rf'(?:[^"\r\n]++|\r(?!\n)|(?<![^{separator}\n])"{_QUOTED_TEXT}"|")++'
    )
    return F.regexp_extract_all(text, F.lit(record_pattern), 0)


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into unquoted field values."""
    field_pattern = F.lit(f'{separator}(?:"({_QUOTED_TEXT})")?+([^{separator}]*+)')
    prefixed_record = F.concat(F.lit(separator), record)
    parsed_fields = F.zip_with(
        F.regexp_extract_all(prefixed_record, field_pattern, 1),
        F.regexp_extract_all(prefixed_record, field_pattern, 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(
        F.split(record, separator)
    )


def parse_typed_value(name: str, data_type: str) -> Column:
    """Parse a column as 'string', 'boolean' or 'float'. Null markers and unparseable values become null."""
    text = F.col(name)
    if data_type == "boolean":
        return F.when(matches(text, "(?i:true|false)"), text.try_cast(data_type))
    if data_type == "float":
        return F.when(matches(text, _NUMBER), text.try_cast(data_type))
    return F.when(~text.isin(NULL_MARKERS), text)
