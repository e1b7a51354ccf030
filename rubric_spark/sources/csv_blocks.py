"""Parallel reader for large CSV files with multiline quoted fields.

A line starts a record if an even number of quotes precede it in the file, so the file is read as blocks of lines:

1. The first pass counts the quotes in each block. A running total identifies the blocks that start inside quotes.
2. The second pass tracks quote parity through each block, concatenates the lines of each record, and parses it.
3. The few records that span a block or batch boundary are reassembled afterwards. No other text is shuffled.

Quote parity is reliable only with RFC 4180 quoting. Every record is validated for this, so a file is never misread.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rubric_spark import runtime
from rubric_spark.operators.columns import named
from rubric_spark.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

# A record that spans blocks and exceeds this size is assumed to contain an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

# Matches a field and its trailing comma, anchored to the end of the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_BLOCK_KEY = ["file", "start"]
_FRAGMENT_SCHEMA = (
    "block int, crlf boolean, place long, piece long, at_edge boolean, text string"
)
_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20)}


class IrregularCsvError(ValueError):
    """Raised when invalid quoting or a schema mismatch in a record or header prevents reading in blocks."""


def read_csv_in_blocks(
    spark: SparkSession,
    path: str,
    schema: StructType,
    number_col: str = "ingest_seq",
    block_bytes: int | None = None,
) -> DataFrame:
    """Read and materialize CSV files with headers, numbering records from 1 by file name and position in the file.

    ``block_bytes`` limits the bytes read per task and defaults to Spark's usual split size. Records are parsed by the
    task that reads them. Raises :class:`IrregularCsvError` if the files need the more lenient parsing or the error
    reporting of Spark's built-in reader.
    """
    # Both passes must use the same file splits, even if executors are added or removed in between.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(runtime.estimate_task_slots(spark))
    }
    if block_bytes:
        split_conf["spark.sql.files.maxPartitionBytes"] = str(block_bytes)
    text_df = spark.read.text(path, lineSep="\n")
    partition_cols = text_df.columns[1:]
    fields = [field for field in schema if field.name not in partition_cols]
    lines = text_df.select(
        F.struct("_metadata.file_path", *map(named, partition_cols)).alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
        (
            F.octet_length("value")
            - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
        ).alias("quotes"),
    )
    with runtime.session_settings(spark, split_conf | _BATCHES):
        blocks = runtime.materialize(_openings(lines), "csv-blocks")
        parsed = _parse_records(_extract_fragments(lines, blocks), fields).withColumn(
            "is_sound", F.col("row").isNotNull()
        )
        fragments = runtime.materialize(
            parsed.withColumn("text", F.when(F.col("at_edge"), F.col("text"))),
            "csv-records",
        )
    fragments = _add_record_numbers(fragments, blocks)

    boundary_records = _merge_fragments(fragments.filter("at_edge"))
    _check_headers(
        boundary_records.filter("is_header"), [field.name for field in fields]
    )
    reassembled = _parse_records(
        boundary_records.filter("not is_header"), fields
    ).select("file", "number", "row")
    reassembled = runtime.materialize(
        reassembled.withColumn("is_sound", F.col("row").isNotNull()), "csv-mended"
    )
    records = (
        fragments.filter("not at_edge").select(reassembled.columns).union(reassembled)
    )
    if (
        malformed_path := records.filter("not is_sound")
        .agg(F.min("file.file_path"))
        .first()[0]
    ):
        raise IrregularCsvError(
            f"{malformed_path} has a record that is badly quoted or does not fit the columns"
        )
    columns = [
        F.col("file" if field.name in partition_cols else "row")[field.name].cast(
            field.dataType
        )
        for field in schema
    ]
    return records.select(*columns, "number").toDF(*schema.names, number_col)


def _openings(lines: DataFrame) -> DataFrame:
    """Return each ``block`` number, the count of preceding quotes in its file, and whether that file uses CRLF.

    The line ending is detected from the file's first line.
    """
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        F.sum("quotes").alias("quotes"),
        F.min_by(F.col("text").endswith("\r"), "place").alias("crlf"),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    return blocks.select(
        *_BLOCK_KEY,
        # A global window is safe: one row per block is no larger than the file listing Spark uses to plan the scan.
        F.row_number().over(Window.orderBy(*_BLOCK_KEY)).alias("block"),
        (F.sum("quotes").over(file_window) - F.col("quotes")).alias("quotes_before"),
        F.first("crlf").over(file_window).alias("crlf"),
    )


def _extract_fragments(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Extract the complete and partial records in each block.

    ``piece`` numbers a block's records from 1, and 0 marks the continuation of a record from an earlier block.
    ``at_edge`` flags fragments that may be headers or incomplete. Lines are shuffled only if there are too many
    blocks to broadcast.
    """
    if blocks.count() <= MAX_BROADCAST_ROWS:
        lines = lines.join(F.broadcast(blocks), _BLOCK_KEY)
    else:
        lines = (
            lines.join(blocks, _BLOCK_KEY)
            .repartition(*_BLOCK_KEY)
            .sortWithinPartitions("block", "place")
        )
    lines = lines.select("block", "crlf", "place", "quotes_before", "quotes", "text")
    return lines.mapInArrow(_join_lines, _FRAGMENT_SCHEMA)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's first line with its continuation lines, skipping empty lines between records."""
    block = None
    for lines in _split_batches_by_block(batches):
        if block != lines["block"][0]:
            block = lines["block"][0]
            quotes_before = lines["quotes_before"][0].as_py()
            last_fragment_id = 0
        cumulative_quotes = np.cumsum(
            np.append(quotes_before, lines["quotes"].to_numpy())
        )
        outside_quotes = cumulative_quotes % 2 == 0
        bounds = np.union1d([0, len(lines)], np.flatnonzero(outside_quotes))
        starts_record = outside_quotes[bounds[:-1]]
        ends_record = outside_quotes[bounds[1:]]
        text = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, lines["text"]),
            pa.scalar("\n", lines["text"].type),
        )
        is_blank = starts_record & np.asarray(
            pc.equal(text, "\r" if lines["crlf"][0].as_py() else "")
        )
        fragment_ids = last_fragment_id + np.cumsum(starts_record & ~is_blank)
        quotes_before = cumulative_quotes[-1]
        last_fragment_id = fragment_ids[-1]
        metadata_cols = {
            name: lines[name].take(bounds[:-1]) for name in ("block", "crlf", "place")
        }
        fragment_cols = {
            "piece": fragment_ids,
            "at_edge": ~starts_record | ~ends_record | (fragment_ids <= 1),
            "text": text,
        }
        yield pa.record_batch(metadata_cols | fragment_cols).filter(~is_blank)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at block boundaries."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=0))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def _add_record_numbers(fragments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each record's source ``file``, global ``number`` (not counting headers) and ``is_header`` flag."""
    sizes = (
        fragments.groupBy("block")
        .agg(F.max("piece").alias("size"))
        .join(blocks, "block")
    )
    global_offset = (
        F.sum("size").over(Window.orderBy("block"))
        - F.col("size")
        - F.dense_rank().over(Window.orderBy("file"))
    )
    file_offset = F.sum("size").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("size")
    offsets = sizes.select(
        "block", "file", global_offset.alias("earlier"), file_offset.alias("in_file")
    )
    new_cols = {
        "number": F.col("earlier") + F.col("piece"),
        "is_header": F.col("in_file") + F.col("piece") == 1,
    }
    return fragments.join(
        broadcast_if_small(runtime.materialize(offsets, "shifts")), "block"
    ).withColumns(new_cols)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    records = fragments.groupBy("file", "crlf", "number", "is_header")
    sizes = records.agg(F.sum(F.octet_length("text")).alias("size"))
    if oversized := sizes.filter(F.col("size") > MAX_RECORD_BYTES).first():
        raise IrregularCsvError(
            f"{oversized.file.file_path} has a quote that is not closed"
        )
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "place", "text")))[
        "text"
    ]
    return records.agg(F.array_join(sorted_texts, "\n").alias("text"))


def _check_headers(headers: DataFrame, names: Sequence[str]) -> None:
    parsed = _parse_records(
        headers, [StructField(name, StringType()) for name in names]
    )
    actual_names = F.array(*(F.lower(F.col("row")[name]) for name in names))
    if mismatch := parsed.filter(
        actual_names != F.lit([name.lower() for name in names])
    ).first():
        raise IrregularCsvError(
            f"The header of {mismatch.file.file_path} is not {', '.join(names)}"
        )


def _parse_records(records: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Parse each complete record's ``text`` into a ``row`` struct, which is null if the record is malformed.

    As in Spark's reader, empty fields become null and the file's line endings are normalized to LF.
    """
    record = F.when(
        F.col("crlf"), F.regexp_replace("text", r"\r(?=\n|\z)", "")
    ).otherwise(F.col("text"))
    cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~cell.isin("", '""'),
            F.when(cell.startswith('"'), unescaped).otherwise(cell),
        )

    values = []
    is_valid = F.octet_length(F.array_join("cells", ",")) == F.octet_length(record)
    for i, field in enumerate(fields):
        cell = F.get("cells", i)
        value = unquote(cell)
        if not isinstance(field.dataType, StringType):
            value = F.from_csv(
                F.when(value.isNotNull(), cell),
                f"value {field.dataType.simpleString()}",
            )["value"]
            is_valid &= value.isNotNull() | unquote(cell).isNull()
        values.append(value.alias(field.name))
    row = F.when((F.size("cells") == len(fields)) & is_valid, F.struct(*values))
    return records.withColumn("cells", cells).withColumn("row", row).drop("cells")
