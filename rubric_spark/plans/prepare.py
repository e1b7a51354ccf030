"""Preparation jobs: transform raw responses into flagged, encoded rows in leakage-safe splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.config import (
    ChunkConfig,
    PrepareConfig,
    QualityConfig,
    SplitConfig,
    TokenizerConfig,
)
from rubric_spark.operators.chunking import ChunkColumns, add_chunks, explode_chunks
from rubric_spark.operators.columns import map_columns, named, require_columns
from rubric_spark.operators.dedupe import (
    deduplicate_with_counts,
    keep_first,
    deduplicate_in_place,
    later_duplicates,
)
from rubric_spark.operators.model_input import add_model_text, is_text_changed
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.ranking import add_row_numbers
from rubric_spark.operators.reconcile import (
    ControlTotalsObserver,
    ControlTotals,
    compute_control_totals_by,
)
from rubric_spark.operators.reports import TOP_VALUE_COLUMNS, describe_groups
from rubric_spark.operators.splits import SPLITS, add_split
from rubric_spark.operators.tokenization import (
    tokenize,
    tokenize_to_columns,
    tokenize_untruncated,
)
from rubric_spark.sources.digests import DigestTree
from rubric_spark.sources.schemas import RESPONSES
from rubric_spark.sources.store import Table, read_report, write_report
from rubric_spark.sources.uploads import (
    STATUSES,
    loaded_rows,
    parse_uploads,
    quarantined_rows,
)

# Default columns for comparing two runs.
DIGEST_COLUMNS = (
    "created_ts",
    "human_score",
    "model_text",
    "needs_review",
    "prompt_id",
    "response_text",
    "split",
    "student_id",
)
# Allow one open writer per split so that tasks need not sort their rows, which are very wide after chunking.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Prepared rows store four versions of their text, so stronger compression is worth the CPU cost.
_TEXT_CODEC = "zstd"


@dataclass(frozen=True)
class PreparationResult:
    """The stored outputs of a preparation run. Every input row is in exactly one of the two tables."""

    prepared: DataFrame
    duplicates: DataFrame
    report: dict[str, Any]
    digests: DigestTree | None = None


def deduplicate_and_split(
    responses: DataFrame, split: SplitConfig, quality: QualityConfig = QualityConfig()
) -> DataFrame:
    """Validate required columns, keep the first row per id, and add ``split``. Every job on raw rows starts this way."""
    require_columns(responses, *quality.required_cols)
    return add_split(
        runtime.repartition_if_small(keep_first(responses)),
        split,
        like=deduplicate_with_counts(responses),
    )


def prepare(responses: DataFrame, config: PrepareConfig = PrepareConfig()) -> DataFrame:
    """Deduplicate, split, flag, normalize, add the prompt, and encode and chunk as configured. Flagged rows are kept.

    The text is shuffled at most once, for deduplication. Both that shuffle and the sort needed to write partitioned
    by split run before the stages that make rows several times wider.
    """
    return _build_model_inputs(
        deduplicate_and_split(responses, config.split, config.quality), config
    )


def _build_model_inputs(kept: DataFrame, config: PrepareConfig) -> DataFrame:
    df = add_model_text(
        add_quality_flags(kept.sortWithinPartitions("split"), config.quality),
        config.prompt,
    )
    df = df.withColumn("norm_changed", is_text_changed())
    if config.tokenizer:
        df = tokenize(df, config.tokenizer)
    if config.chunks:
        df = add_chunks(df, config.chunks)
    return df


def run_preparation(
    responses: DataFrame, output: str, config: PrepareConfig = PrepareConfig()
) -> PreparationResult:
    """Write ``prepared`` rows partitioned by split, the removed ``duplicates`` and a ``report`` under ``output``.

    The report records the input's control totals as ``read``. If the two tables do not match them, the run raises
    :class:`~rubric_spark.operators.reconcile.ReconciliationError` and writes no report.
    """
    return _write_preparation(responses, output, config, {})


def read_preparation(spark: SparkSession, output: str) -> PreparationResult:
    """Read the outputs of the last run in ``output``. Raises ``ValueError`` if that run did not finish."""
    report = read_report(spark, output)
    tables = {
        name: Table(spark, f"{output}/{name}") for name in ("prepared", "duplicates")
    }
    if report.get("versions") != _get_table_versions(tables):
        raise ValueError(
            f"The tables in {output} are not those of its last finished run; prepare them again"
        )
    digest_tree = report["digests"] and DigestTree(
        _get_digest_path(output, report["run_id"]), **report["digests"]
    )
    return PreparationResult(
        *(table.read() for table in tables.values()), report, digest_tree
    )


def tally_destinations(
    prepared: DataFrame, duplicates: DataFrame
) -> dict[str, ControlTotals]:
    """Compute control totals for each split and for the duplicates."""
    duplicate_seqs_df = duplicates.select(F.lit("duplicates"), "ingest_seq")
    return compute_control_totals_by(
        prepared.select("split", "ingest_seq").union(duplicate_seqs_df), "split"
    )


def write_row_digests(
    prepared: DataFrame, path: str, columns: Sequence[str] = DIGEST_COLUMNS
) -> DigestTree:
    """Write the digests of the prepared rows to a new directory."""
    return DigestTree.build(prepared, path, "response_id", columns, carries=["split"])


def run_upload_preparation(
    records: DataFrame, output: str, config: PrepareConfig = PrepareConfig()
) -> PreparationResult:
    """Apply :func:`run_preparation` to uploaded JSON and CSV files, in arrival order.

    Records that cannot be loaded go to ``quarantine``, and the report also includes record counts by status.
    """
    parsed_df = runtime.materialize(
        parse_uploads(records, config.quality.required_cols), "uploads"
    )
    Table(records.sparkSession, f"{output}/quarantine").replace(
        quarantined_rows(parsed_df)
    )
    status_counts = dict.fromkeys(STATUSES, 0) | dict(
        parsed_df.groupBy("status").count().collect()
    )
    responses = add_row_numbers(
        loaded_rows(parsed_df),
        ["received_ts", "source_file", "record_no"],
        "ingest_seq",
    )
    return _write_preparation(responses, output, config, {"records": status_counts})


def run_document_chunking(
    documents: DataFrame,
    output: str,
    columns: Mapping[str, str],
    config: PrepareConfig = PrepareConfig(),
) -> DataFrame:
    """Write long texts under ``output`` as one row per token chunk, without truncation.

    ``columns`` maps this library's column names to the source table's. The chunk table keeps the source's id column
    name. Unless ``config`` overrides it, chunks are non-overlapping and padded with the tokenizer's pad id.
    """
    tokenizer = config.tokenizer or TokenizerConfig()
    flagged_df = add_quality_flags(
        map_columns(documents, columns, RESPONSES), config.quality
    )
    encoded_df = tokenize_untruncated(
        add_model_text(flagged_df, config.prompt), tokenizer
    )
    document_id = named(columns.get("response_id", "response_id"))
    chunks_df = explode_chunks(
        encoded_df, config.chunks or ChunkConfig(pad_token_id=tokenizer.pad_id)
    ).select(
        document_id,
        "chunk_index",
        "num_chunks",
        "needs_review",
        "input_ids",
        "attention_mask",
    )
    return Table(documents.sparkSession, f"{output}/chunks").replace(chunks_df)


def run_reencoding(
    prepared: DataFrame,
    output: str,
    tokenizer: TokenizerConfig,
    chunks: ChunkConfig,
    names: ChunkColumns,
    text_col: str = "model_text",
) -> DataFrame:
    """Re-encode and chunk the full text with another vocabulary, and write the rows partitioned by split.

    ``names`` gives the new column names. Existing columns are unchanged, so models with different vocabularies can be
    compared on the same splits.
    """
    require_columns(prepared, text_col, "split")
    if conflicting_cols := [
        name for name in names if name.lower() in map(str.lower, prepared.columns)
    ]:
        raise ValueError(
            f"The table already has {', '.join(conflicting_cols)}; choose other names for the new columns"
        )
    encoded_df = tokenize_to_columns(
        prepared, tokenizer, text_col, names.ids, names.mask
    )
    chunked_df = add_chunks(encoded_df, chunks, names.ids, names.mask, names)
    with runtime.session_settings(prepared.sparkSession, _CONCURRENT_WRITER_CONF):
        return Table(prepared.sparkSession, f"{output}/prepared", ["split"]).replace(
            chunked_df
        )


def _write_preparation(
    responses: DataFrame,
    output: str,
    config: PrepareConfig,
    extra_report_fields: dict[str, Any],
) -> PreparationResult:
    spark = responses.sparkSession
    run_id = runtime.new_run_id()
    tables = {
        "prepared": Table(
            spark, f"{output}/prepared", ["split"], compression=_TEXT_CODEC
        ),
        "duplicates": Table(spark, f"{output}/duplicates"),
    }
    require_columns(responses, *config.quality.required_cols)
    deduplicated_df = runtime.repartition_if_small(
        deduplicate_in_place(responses), like=responses
    )
    model_inputs_df = _build_model_inputs(
        add_split(
            deduplicated_df, config.split, like=deduplicate_with_counts(responses)
        ),
        config,
    )
    observer = ControlTotalsObserver(responses)
    writes = list(
        zip(tables.values(), (model_inputs_df, later_duplicates(observer.rows)))
    )
    prepared, duplicates = runtime.run_concurrently(
        spark, lambda write: Table.replace(*write), writes
    )
    count_fns = (_count_stages, tally_destinations)
    stage_stats, stored_totals = runtime.run_concurrently(
        spark, lambda count_fn: count_fn(prepared, duplicates), count_fns
    )
    input_totals = observer.reconcile(stored_totals)
    digest_tree = (
        write_row_digests(prepared, _get_digest_path(output, run_id))
        if config.digests
        else None
    )
    report = {
        "run_id": run_id,
        "settings": asdict(config),
        **extra_report_fields,
        "read": asdict(input_totals),
        "stages": stage_stats,
        "versions": _get_table_versions(tables),
        "digests": digest_tree
        and {
            name: value for name, value in asdict(digest_tree).items() if name != "path"
        },
    }
    write_report(spark, output, report)
    return PreparationResult(prepared, duplicates, report, digest_tree)


def _get_table_versions(tables: Mapping[str, Table]) -> dict[str, int]:
    return {name: table.require_commit()["version"] for name, table in tables.items()}


def _get_digest_path(output: str, run_id: str) -> str:
    return f"{output}/digests/{run_id}"


def _count_stages(prepared: DataFrame, duplicates: DataFrame) -> dict[str, Any]:
    """Compute per-stage statistics from the stored tables, so the report reflects what was actually written."""
    report_cols = [name for name in TOP_VALUE_COLUMNS if name in duplicates.columns]
    stages_passed = F.array(F.lit("raw"), F.lit("after_qc"), "split")
    prepared_stages_df = prepared.select(
        stages_passed.alias("stages"), *report_cols, "needs_review", "norm_changed"
    )
    duplicate_stages_df = duplicates.select(
        F.lit(["raw", "duplicates"]).alias("stages"), *report_cols
    )
    exploded_df = prepared_stages_df.unionByName(
        duplicate_stages_df, allowMissingColumns=True
    ).withColumn("stage", F.explode("stages"))
    rates = {
        f"{flag}_rate": F.when(F.col("stage") != "raw", F.col(flag))
        for flag in ("needs_review", "norm_changed")
    }
    stats_df = describe_groups(exploded_df, "stage", rates).withColumnRenamed(
        "n_rows", "rows"
    )
    default_stats = {
        "rows": 0,
        **dict.fromkeys(rates),
        **dict.fromkeys(TOP_VALUE_COLUMNS.values(), ""),
    }
    stats_by_stage = {
        row.stage: {name: row[name] for name in default_stats}
        for row in stats_df.collect()
    }
    return (
        dict.fromkeys(("raw", "duplicates", "after_qc", *SPLITS), default_stats)
        | stats_by_stage
    )
