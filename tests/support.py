"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rubric_spark.sources.readers import table_path
from rubric_spark.sources.schemas import TABLES


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict() for row in df.collect()]


def column(df: DataFrame, name: str) -> list[Any]:
    return [row[0] for row in df.select(name).collect()]


def read_table_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that rows match in any order, with a float tolerance of 1e-9 and NaNs treated as equal."""
    actual, expected = (
        sorted(map(tuple, rows), key=_without_floats) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected, strict=True)
        if not _is_close(got, wanted)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _without_floats(value: Any) -> str:
    if isinstance(value, tuple | list):
        return ",".join(map(_without_floats, value))
    return "" if isinstance(value, float) else repr(value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
