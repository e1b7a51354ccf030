"""Parse uploaded files, stored as a table with one row per record, into typed responses.

Records are parsed individually in the JVM, so one large file parallelizes as well as many small ones. Each gets a
``status``: ``loaded``, ``malformed`` if it cannot be parsed, or ``refused`` if its file is missing a required column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.config import QualityConfig
from rubric_spark.functions import records as parsing
from rubric_spark.operators.joins import salted_join
from rubric_spark.operators.quality import missing_required
from rubric_spark.sources.schemas import RESPONSE_FIELDS

RECORD_KEY = ["source_file", "record_no"]
STATUSES = ("loaded", "malformed", "refused")
JSON_SUFFIX = ".jsonl"
CSV_SUFFIX = ".csv"

_REQUIRED_COLS = QualityConfig().required_cols


def filter_by_suffix(records: DataFrame, suffix: str) -> DataFrame:
    """Return the records whose source file name ends with ``suffix``."""
    return records.filter(F.col("source_file").endswith(suffix))


def parse_json_uploads(records: DataFrame) -> DataFrame:
    """Deduplicate and parse JSON Lines records. An invalid score or timestamp becomes null; the record still loads."""
    raw_record = F.col("raw_record")
    json_df = (
        filter_by_suffix(records, JSON_SUFFIX)
        .dropDuplicates(RECORD_KEY)
        .withColumn(
            "members", parsing.parse_json_line(raw_record, RESPONSE_FIELDS.names)
        )
        .withColumn("members", parsing.json_object(raw_record, F.col("members")))
        .withColumn("written", parsing.extract_raw_members(raw_record))
    )
    is_malformed = F.col("members").isNull()
    validated_df = json_df.withColumn(
        "problem",
        F.when(is_malformed, _error_struct("malformed", "not exactly one JSON object")),
    )
    raw_fields = {
        name: parsing.json_text(F.col("members"), F.col("written"), name)
        for name in RESPONSE_FIELDS.names
    }
    return _cast_fields(validated_df, raw_fields)


def parse_csv_uploads(
    records: DataFrame, required_cols: Sequence[str] = _REQUIRED_COLS
) -> DataFrame:
    """Deduplicate and parse CSV data rows, using each file's header to locate its fields."""
    records = filter_by_suffix(records, CSV_SUFFIX)
    header_names = F.col("names")
    positions = [
        F.array_position(header_names, name).cast("int").alias(name)
        for name in RESPONSE_FIELDS.names
    ]
    headers_df = _csv_headers(records).select(
        "source_file",
        F.size(header_names).alias("width"),
        F.array_except(F.lit(list(required_cols)), header_names).alias("missing"),
        F.struct(*positions).alias("at"),
    )
    data_df = records.filter(F.col("record_no") != 1)
    raw_record = F.col("raw_record")
    missing_cols_reason = F.concat(
        F.lit("header lacks "), F.array_join("missing", ", ")
    )
    error = (
        F.when(F.col("width").isNull(), _error_struct("refused", "file has no header"))
        .when(F.size("missing") > 0, _error_struct("refused", missing_cols_reason))
        .when(
            ~parsing.is_csv_record(raw_record),
            _error_struct("malformed", "open or stray quote"),
        )
        .when(
            F.size("fields") != F.col("width"),
            _error_struct("malformed", "field count differs from the header"),
        )
    )
    validated_df = (
        salted_join(
            data_df.dropDuplicates(RECORD_KEY),
            headers_df,
            ["source_file"],
            "record_no",
            "left",
            sized_by=data_df,
        )
        .withColumn("fields", parsing.csv_fields(raw_record))
        .withColumn("problem", error)
    )
    raw_fields = {
        name: parsing.csv_value(F.get("fields", F.col("at")[name] - 1))
        for name in RESPONSE_FIELDS.names
    }
    return _cast_fields(validated_df, raw_fields)


def parse_uploads(
    records: DataFrame, required_cols: Sequence[str] = _REQUIRED_COLS
) -> DataFrame:
    """Parse JSON Lines and CSV records into a common schema."""
    return parse_json_uploads(records).unionByName(
        parse_csv_uploads(records, required_cols)
    )


def loaded_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed responses with their source file and record number."""
    return parsed_df.filter(F.col("status") == "loaded").drop(
        "status", "reason", "raw_record"
    )


def quarantined_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the records that failed to load, with their raw text and failure reason."""
    return parsed_df.filter(F.col("status") != "loaded").drop(
        *RESPONSE_FIELDS.names, "flag_bad_timestamp"
    )


def check_upload_columns(
    records: DataFrame, required_cols: Sequence[str] = _REQUIRED_COLS
) -> DataFrame:
    """Return each file's record count and missing required columns.

    A CSV file's columns come from its header. For any other file, they are the keys of its valid JSON objects.
    """
    raw_record = F.col("raw_record")
    is_csv = F.col("source_file").endswith(CSV_SUFFIX)
    column_names = F.when(
        is_csv & (F.col("record_no") == 1), _header_names(raw_record)
    ).otherwise(F.map_keys(parsing.json_object(raw_record, F.col("parsed"))))
    presence_flags = [
        F.array_contains("names", name).alias(f"has_{index}")
        for index, name in enumerate(required_cols)
    ]
    missing_cols = [
        F.when(F.count_if(f"has_{index}") == 0, name)
        for index, name in enumerate(required_cols)
    ]
    return (
        records.withColumn(
            "parsed", F.when(~is_csv, parsing.parse_json_line(raw_record))
        )
        .withColumn("names", column_names)
        .select(*RECORD_KEY, *presence_flags)
        .distinct()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_records"),
            F.array_compact(F.array(*missing_cols)).alias("missing_columns"),
        )
        .withColumn("is_valid", F.size("missing_columns") == 0)
    )


def summarize_intake(
    parsed_df: DataFrame,
    known_responses: DataFrame,
    required_cols: Sequence[str] = _REQUIRED_COLS,
) -> DataFrame:
    """Count each file's records by status, plus the loaded records that are incomplete or reuse a known response id."""
    is_loaded = F.col("status") == "loaded"
    count_exprs = {
        "n_records": F.count("*"),
        **{f"n_{status}": F.count_if(F.col("status") == status) for status in STATUSES},
        "n_bad_timestamp": F.count_if("flag_bad_timestamp"),
        "n_missing_required": F.count_if(
            is_loaded & missing_required(parsed_df, required_cols)
        ),
    }
    id_counts_df = parsed_df.groupBy("source_file", "response_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    # The salted join reads this side twice, so materialize it to avoid parsing the records twice.
    id_counts_df = runtime.materialize(id_counts_df, "intake")
    known_ids_df = (
        known_responses.select("response_id")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    return (
        salted_join(id_counts_df, known_ids_df, ["response_id"], "source_file", "left")
        .groupBy("source_file")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.sum(F.when(F.col("is_known"), F.col("n_loaded")).otherwise(0)).alias(
                "n_already_known"
            ),
        )
    )


def _header_names(header: Column) -> Column:
    return F.transform(parsing.csv_fields(header), parsing.csv_value)


def _csv_headers(records: DataFrame) -> DataFrame:
    headers_df = (
        records.filter(F.col("record_no") == 1)
        .select("source_file", "raw_record")
        .distinct()
    )
    return headers_df.select(
        "source_file", _header_names(F.col("raw_record")).alias("names")
    )


def _error_struct(status: str, reason: Column | str) -> Column:
    return F.struct(F.lit(status).alias("status"), F.lit(reason).alias("reason"))


def _cast_fields(
    validated_df: DataFrame, raw_fields: Mapping[str, Column]
) -> DataFrame:
    """Cast the fields of valid records. For records with a ``problem``, keep the reason and raw text instead."""
    error = F.col("problem")
    return (
        validated_df.select(
            *RECORD_KEY,
            "received_ts",
            F.coalesce(error["status"], F.lit("loaded")).alias("status"),
            error["reason"].alias("reason"),
            F.when(error.isNotNull(), F.col("raw_record")).alias("raw_record"),
            *[
                F.when(error.isNull(), raw_value).alias(name)
                for name, raw_value in raw_fields.items()
            ],
        )
        .withColumn("human_score", parsing.strict_int(F.col("human_score")))
        .withColumn("created_ts", parsing.strict_timestamp(F.col("created_ts")))
        .withColumn(
            "flag_bad_timestamp",
            F.when(F.col("status") == "loaded", F.col("created_ts").isNull()),
        )
    )
