"""Readers that apply declared schemas to Parquet, ORC, CSV and JSON tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rubric_spark import runtime
from rubric_spark.config import require_choice
from rubric_spark.operators.columns import (
    map_columns,
    require_columns,
    make_unique_column_name,
)
from rubric_spark.operators.joins import broadcast_if_small
from rubric_spark.operators.ranking import add_row_numbers
from rubric_spark.sources.csv_blocks import IrregularCsvError, read_csv_in_blocks
from rubric_spark.sources.schemas import RESPONSES, TABLES

# If unset, charToEscapeQuoteEscaping is NUL, which makes Spark drop every NUL inside a quoted field.
_CSV_QUOTING = {"multiLine": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        **_CSV_QUOTING,
    },
    "json": {"mode": "FAILFAST"},
}
CSV_BLOCK_BYTES = 128 << 20
_UNSPLITTABLE_PATTERN = r"\.(?:gz|gzip|deflate|lz4|snappy|zst|zstd)$"


def read_with_schema(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    file_format: str = "parquet",
    source_ddl: str | None = None,
) -> DataFrame:
    """Read a table with the declared column types.

    Extra columns pass through. Declared columns missing from the files are omitted rather than filled with nulls,
    so a job that needs one fails with an error naming it. Responses can contain line breaks, so each CSV file is
    read by a single task; :func:`read_responses` splits large files. JSON schema inference requires an extra scan,
    which is skipped if ``source_ddl`` gives the source schema, e.g. ``"id string, answer string"``.
    """
    require_choice("file format", file_format, FORMAT_OPTIONS)
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    source_schema = (
        StructType.fromDDL(source_ddl) if source_ddl else reader.load(path).schema
    )
    types = {field.name: field.dataType for field in declared_schema}
    schema = StructType(
        [
            StructField(field.name, types.get(field.name, field.dataType))
            for field in source_schema
        ]
    )
    return reader.schema(schema).load(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in :mod:`rubric_spark.sources.schemas` from a directory of Parquet tables."""
    return read_with_schema(spark, table_path(data_dir, name), TABLES[name])


def read_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: Mapping[str, str] | None = None,
    source_ddl: str | None = None,
    block_bytes: int = CSV_BLOCK_BYTES,
) -> DataFrame:
    """Read a delivery of responses. ``columns`` maps this library's column names to source column names.

    If ``ingest_seq`` is missing, it is generated in order of file name and row position within each file. CSV files
    larger than ``block_bytes`` are read in parallel, with the same result.
    """
    df = read_with_schema(spark, path, RESPONSES, file_format, source_ddl)
    columns = columns or {}
    has_ingest_seq = "ingest_seq" in map_columns(df, columns, RESPONSES).columns
    if file_format == "csv" and _has_large_splittable_file(spark, path, block_bytes):
        temp_col = make_unique_column_name("number", df)
        try:
            df = read_csv_in_blocks(
                spark,
                path,
                df.schema,
                temp_col if has_ingest_seq else "ingest_seq",
                block_bytes,
            )
            return map_columns(df.drop(temp_col), columns, RESPONSES)
        except IrregularCsvError as error:
            logging.getLogger(__name__).warning(
                "Reading each CSV file in one task, because %s", error
            )
    return map_columns(
        df if has_ingest_seq else _add_ingest_seq(df, file_format), columns, RESPONSES
    )


def union_deliveries(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two deliveries so that ``second`` follows ``first`` in ``ingest_seq``, filling missing columns with nulls.

    The second delivery's ``ingest_seq`` is offset, which avoids a shuffle. If that would overflow a 64-bit integer,
    all rows are renumbered instead.
    """
    for df in (first, second):
        require_columns(df, "ingest_seq")
    last_seq = first.agg(F.max("ingest_seq")).first()[0] or 0
    min_seq, max_seq = (
        bound or 0
        for bound in second.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    )
    if (offset := max(last_seq + 1 - min_seq, 0)) + max(max_seq, 0) < 2**63:
        return first.unionByName(
            second.withColumn("ingest_seq", F.col("ingest_seq") + offset),
            allowMissingColumns=True,
        )
    order_col = make_unique_column_name("turn", first, second)
    union_df = first.withColumn(order_col, F.lit(1)).unionByName(
        second.withColumn(order_col, F.lit(2)), allowMissingColumns=True
    )
    return add_row_numbers(union_df, [order_col, "ingest_seq"], "ingest_seq").drop(
        order_col
    )


def _has_large_splittable_file(
    spark: SparkSession, path: str, threshold_bytes: int
) -> bool:
    """Return whether any splittable file is larger than ``threshold_bytes``."""
    files_df = spark.read.format("binaryFile").load(path)
    return not files_df.filter(
        (F.col("length") > threshold_bytes)
        & ~F.col("path").rlike(_UNSPLITTABLE_PATTERN)
    ).isEmpty()


def _add_ingest_seq(df: DataFrame, file_format: str) -> DataFrame:
    """Add ``ingest_seq`` as the row count of all preceding file blocks plus the row's position in its own block.

    No text is shuffled. Parquet exposes each row's index in its file. In other formats the position is known only
    to the task that reads the block, so the rows are first materialized with their positions.
    """
    block_col, position_col, offset_col = (
        make_unique_column_name(prefix, df) for prefix in ("block", "place", "shift")
    )
    if file_format == "parquet":
        indexed_df = df.withColumns(
            {
                block_col: F.col("_metadata.file_path"),
                position_col: F.col("_metadata.row_index"),
            }
        )
    else:
        block_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
        indexed_df = runtime.materialize(
            df.withColumns(
                {block_col: block_key, position_col: F.monotonically_increasing_id()}
            ),
            "placed",
        )
    sizes = indexed_df.groupBy(block_col).agg(
        F.count("*").alias("size"), F.max(position_col).alias("last")
    )
    # A global window is safe: one row per block is no larger than the file listing Spark uses to plan the scan.
    offsets = sizes.select(
        block_col,
        (F.sum("size").over(Window.orderBy(block_col)) - F.col("last")).alias(
            offset_col
        ),
    )
    joined_df = indexed_df.join(
        broadcast_if_small(runtime.materialize(offsets, "shifts")), block_col
    )
    return joined_df.withColumn(
        "ingest_seq", F.col(position_col) + F.col(offset_col)
    ).drop(block_col, position_col, offset_col)
