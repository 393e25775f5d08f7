"""Parse search requests into a query type, search text and area.

A request's department and postal code filters are combined into one `area` code. Each document belongs to three
areas: nationwide, its department and its postal code. This makes the filters part of the join key, so a request is
never joined to documents outside its area.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.identifiers import DEPARTMENTS, dept_of
from orgweave.functions.text import is_blank, or_null, strip, terms, zero_pad

NATIONWIDE_AREA = "all"

_PUNCTUATION = r"(?U:[^\p{L}\p{M}\p{N}\s])"
_OPERATOR = "(?:AND|OR|NOT)"

# Matches every literal request but few names.
LITERAL_MARKER_PATTERN = f"{_PUNCTUATION}|{_OPERATOR}"


def _is_literal() -> Column:
    return F.col("argument").rlike(rf"{_PUNCTUATION}|(?U:(?<!\S){_OPERATOR}(?!\S))")


def _search_area() -> Column:
    """Return the area code that satisfies both filters, or null if they are invalid or conflict."""
    dept = zero_pad(strip(or_null("dept")), 2)
    postal_code = zero_pad(strip(or_null("postal_code")), 5)
    is_consistent = dept.isNull() | (dept == dept_of(postal_code))
    return (
        F.when(
            postal_code.isNotNull(),
            F.when(is_consistent & (F.length(postal_code) == 5), postal_code),
        )
        .when(dept.isNotNull(), F.when(F.length(dept) == 2, dept))
        .otherwise(NATIONWIDE_AREA)
    )


def areas_for_postal_code(postal_code_column: str) -> Column:
    return F.array(
        F.lit(NATIONWIDE_AREA), dept_of(postal_code_column), F.col(postal_code_column)
    )


def get_requested_departments(requests: DataFrame) -> DataFrame:
    """Return each `dept` that overlaps the `area` of any request."""
    departments = F.when(
        F.col("area") == NATIONWIDE_AREA, F.lit(DEPARTMENTS)
    ).otherwise(F.array(dept_of("area")))
    return (
        requests.select("area").distinct().select(F.explode(departments).alias("dept"))
    )


def plain(requests: DataFrame) -> DataFrame:
    """Return `request_id`, sorted `words` and `area` for non-blank requests without punctuation or operators."""
    plain_requests = requests.filter(~is_blank("argument") & ~_is_literal())
    return plain_requests.select(
        "request_id",
        F.sort_array(terms("argument")).alias("words"),
        _search_area().alias("area"),
    )


def get_literal_requests(requests: DataFrame) -> DataFrame:
    """Return `request_id`, `needle` and `area` for requests with punctuation or operators, which match literally."""
    needle = F.upper(strip("argument"))
    return requests.filter(_is_literal()).select(
        "request_id", needle.alias("needle"), _search_area().alias("area")
    )
