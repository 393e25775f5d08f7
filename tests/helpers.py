"""Helpers for building small input tables and comparing results."""

import unicodedata
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from orgweave import definitions, schemas
from orgweave.session import create_local_df


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[dict], part: str | None = None
) -> None:
    """Write an input table, or add a part file to it. Columns missing from a row default to null."""
    path = data_dir / f"{table_name}.parquet"
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.INPUTS[table_name])),
        path,
    )


def read_table(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    schema = schemas.INPUTS[table_name]
    return create_local_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def run_reference_sql(job_name: str, data_dir: Path | str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in schemas.INPUTS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(definitions.sql(job_name)).to_arrow_table()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def _sort_key(row: dict) -> tuple[str, str]:
    """Return a sort key in which floating-point error only breaks ties between otherwise equal rows."""
    return _rounded_repr(row), repr(
        [value for value in row.values() if isinstance(value, float)]
    )


def _rounded_repr(value) -> str:
    if isinstance(value, dict):
        return repr([_rounded_repr(field) for field in value.values()])
    if hasattr(value, "timestamp"):
        return repr(value.timestamp())
    return repr(round(value, 4) + 0.0 if isinstance(value, float) else value)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, including duplicates, in any order. Doubles are compared with a tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert _schema_string(actual) == _schema_string(expected)
        expected = expected.to_pylist()
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (actual.to_pylist(), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            approx_doubles = {
                name: pytest.approx(x, 1e-9, 1e-6)
                for name, x in expected_row.items()
                if isinstance(x, float)
            }
            assert row == expected_row | approx_doubles
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_initial_plans(*dfs: DataFrame) -> str:
    """Return the DataFrames' physical plans before adaptive query execution modifies them."""
    return "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)


def count_parquet_rows(files: Iterable[str]) -> int:
    return sum(
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    )


def reference_terms(text: str | None) -> list[str]:
    unaccented_chars = [
        c
        for c in unicodedata.normalize("NFD", (text or "").lower())
        if unicodedata.category(c)[0] != "M"
    ]
    runs = groupby(unaccented_chars, lambda c: unicodedata.category(c)[0] in "LN")
    return ["".join(run) for is_term, run in runs if is_term]


@cache
def plain_trigrams(text: str) -> frozenset[str]:
    return frozenset(text[start : start + 3] for start in range(len(text) - 2))


def trigram_similarity(left: str, right: str) -> float:
    overlap = len(plain_trigrams(left) & plain_trigrams(right))
    return overlap and overlap / (
        len(plain_trigrams(left)) + len(plain_trigrams(right)) - overlap
    )
