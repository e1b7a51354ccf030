"""Column validation, naming and reshaping helpers. Validation uses only the schema, so it fails before reading data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class MissingColumnsError(ValueError, KeyError):
    """Raised when a DataFrame is missing required columns, which are listed in ``columns``."""

    def __init__(self, columns: list[str]) -> None:
        super().__init__(columns)
        self.columns = columns

    def __str__(self) -> str:
        return f"The table lacks required columns: {', '.join(self.columns)}"


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``, in the order given. Matching is case-sensitive."""
    existing_cols = set(df.columns)
    return [name for name in dict.fromkeys(required) if name not in existing_cols]


def require_columns(df: DataFrame, *required: str) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(missing)


def quoted(name: str) -> str:
    """Quote a column name with backticks. Source names may contain dots, which Spark parses as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.expr(quoted(name))


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_cols = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_cols:
        name = f"_{name}"
    return name


def column_or_null(df: DataFrame, name: str) -> Column:
    """Return the column if it exists, otherwise a null literal."""
    return named(name) if name in df.columns else F.lit(None)


def map_columns(
    df: DataFrame, mapping: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Copy source columns (the mapping's values) to target columns (its keys), cast to their types in ``schema``."""
    require_columns(df, *mapping.values())
    if unknown := sorted(set(mapping) - set(schema.names)):
        raise ValueError(
            f"Cannot map to {', '.join(unknown)}; choose from {', '.join(schema.names)}"
        )
    return df.withColumns(
        {
            target: named(source).cast(schema[target].dataType)
            for target, source in mapping.items()
        }
    )


def unpivot_columns(
    name_col: str, value_col: str, values: Mapping[str, Column]
) -> Column:
    """Return a generator expression that unpivots each input row into one (name, value) row per entry of ``values``."""
    structs = [
        F.struct(F.lit(name).alias(name_col), value.alias(value_col))
        for name, value in values.items()
    ]
    return F.inline(F.array(*structs))


def cast_to_strings(*names: str) -> dict[str, Column]:
    """Return the columns cast to string and keyed by name, for use with :func:`unpivot_columns`."""
    return {name: named(name).cast("string") for name in names}


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals, e.g. a run summary. Unlike ``createDataFrame``, needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    structs = [
        F.struct(*[F.lit(row[name]) for name in struct_type.names]).cast(struct_type)
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(ArrayType(struct_type)))
    )


def create_values_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame of strings, to union with a report's input so empty groups also get a row."""
    return create_literal_df(
        spark, f"{name} string", [{name: value} for value in values]
    )
