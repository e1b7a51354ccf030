"""Exact summaries of a response table, for audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rubric_spark.config import QualityConfig
from rubric_spark.operators.columns import create_values_df, named, create_literal_df
from rubric_spark.operators.dedupe import deduplicate_with_counts
from rubric_spark.operators.model_input import add_normalized_text, is_text_changed
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.ranking import add_row_numbers, top_k_per_group
from rubric_spark.operators.splits import SPLITS, filter_splits

STAGES = ("raw", "after_qc", *SPLITS)
# Maps each source column to the summary column that lists its most frequent values.
TOP_VALUE_COLUMNS = {"prompt_id": "top_prompts", "human_score": "top_scores"}

_VALUE_ARRAY_TYPE = "array<struct<column_name:string,value_text:string,number:double>>"


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where ``condition`` is true, or null if there are no rows."""
    return F.avg(condition.cast("double"))


def find_most_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    k: int = 3,
    by: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` most frequent values of each column per group, in one pass. Missing columns are skipped.

    Null counts as a value. Ties are broken by ascending value, nulls last. Each boolean column in ``flags`` is
    aggregated to the fraction of that value's rows where it is true.
    """
    value_structs = [
        F.struct(
            F.lit(field.name),
            named(field.name).cast("string"),
            (
                named(field.name)
                if isinstance(field.dataType, NumericType)
                else F.lit(None)
            ).cast("double"),
        )
        for field in df.schema
        if field.name in columns
    ]
    unpivoted = df.select(
        *by, *flags, F.inline(F.array(*value_structs).cast(_VALUE_ARRAY_TYPE))
    )
    aggregates = [
        F.count("*").alias("n"),
        *(fraction_where(F.col(flag)).alias(flag) for flag in flags),
    ]
    counts = unpivoted.groupBy(*by, "column_name", "value_text", "number").agg(
        *aggregates
    )
    order = [F.desc("n"), F.asc_nulls_last("number"), F.asc_nulls_last("value_text")]
    top_values = top_k_per_group(counts, [*by, "column_name"], order, k)
    return top_values.select(*by, "column_name", "rank_no", "value_text", "n", *flags)


def describe_groups(
    df: DataFrame, by: str, rates: Mapping[str, Column], k: int = 3
) -> DataFrame:
    """Compute ``n_rows``, the given ``rates`` and the top ``k`` prompts and scores for each group, in one pass."""
    value_cols = [name for name in TOP_VALUE_COLUMNS if name in df.columns]
    # A constant column has a single value, so its count and rates are the group-level totals.
    projected = df.select(
        by,
        *value_cols,
        F.lit(0).alias("whole"),
        *(flag.alias(name) for name, flag in rates.items()),
    )
    top_values = find_most_frequent_values(
        projected, [*value_cols, "whole"], k, [by], list(rates)
    ).withColumnRenamed("n", "n_rows")
    entry = F.concat_ws(":", F.coalesce("value_text", F.lit("None")), "n_rows")

    def get_value_at_rank(column: str, rank: int, value: Column) -> Column:
        return F.max(
            F.when((F.col("column_name") == column) & (F.col("rank_no") == rank), value)
        )

    def format_top_values(column: str) -> Column:
        return F.concat_ws(
            "; ", *(get_value_at_rank(column, rank, entry) for rank in range(1, k + 1))
        )

    return top_values.groupBy(by).agg(
        *(
            get_value_at_rank("whole", 1, F.col(name)).alias(name)
            for name in ("n_rows", *rates)
        ),
        *(
            format_top_values(column).alias(name)
            for column, name in TOP_VALUE_COLUMNS.items()
        ),
    )


def summarize_split_composition(prepared: DataFrame, k: int = 3) -> DataFrame:
    """Return each prompt's row count, share and rank within each split, plus the split's top prompts and scores.

    Prompt cardinality can be very high, so ranks come from a global row numbering instead of a window per split.
    """
    summaries = describe_groups(prepared, "split", {}, k).collect()
    counts = prepared.groupBy("split", "prompt_id").agg(F.count("*").alias("n"))
    sort_keys = {"fewer": -F.col("n"), "unnamed": F.col("prompt_id").isNull()}
    numbered = add_row_numbers(
        counts.withColumns(sort_keys), ["split", *sort_keys, "prompt_id"], "place"
    )
    split_offsets = dict(numbered.groupBy("split").agg(F.min("place")).collect())
    split_stats = create_literal_df(
        prepared.sparkSession,
        "split string, n_rows long, top_prompts string, top_scores string, first_place long",
        [row.asDict() | {"first_place": split_offsets[row.split]} for row in summaries],
    )
    return numbered.join(F.broadcast(split_stats), "split").select(
        "prompt_id",
        "split",
        "n",
        (F.col("n") / F.col("n_rows")).alias("share_of_split"),
        (F.col("place") - F.col("first_place") + 1).cast("int").alias("rank_no"),
        *(F.col(name).alias(f"split_{name}") for name in TOP_VALUE_COLUMNS.values()),
    )


def summarize_run(
    responses: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return a one-row summary with the raw, kept and duplicate row counts.

    Also reports the fractions of kept rows that need review and whose text was changed by normalization.
    """
    deduplicated = deduplicate_with_counts(
        add_normalized_text(add_quality_flags(responses, config)).withColumn(
            "changed", is_text_changed()
        ),
        count_col="n_received",
    )
    raw_count = F.coalesce(F.sum("n_received"), F.lit(0))
    return deduplicated.agg(
        raw_count.alias("raw_rows"),
        F.count("*").alias("kept_rows"),
        (raw_count - F.count("*")).alias("duplicates_removed"),
        fraction_where(F.col("needs_review")).alias("needs_review_rate"),
        fraction_where(F.col("changed")).alias("norm_changed_rate"),
    )


def summarize_stages(raw: DataFrame, prepared: DataFrame, k: int = 3) -> DataFrame:
    """Return the row count, review rate and top prompts and scores for the raw data, post-QC data and each split.

    ``prepared`` holds the deduplicated rows with ``needs_review`` and ``split``. Empty stages still get a row.
    """
    value_cols = [name for name in TOP_VALUE_COLUMNS if name in raw.columns]
    with_stage = raw.select(F.lit("raw").alias("stage"), *value_cols).unionByName(
        prepared.select("needs_review", "split", *value_cols)
        .withColumn("stage", F.explode(F.array(F.lit("after_qc"), "split")))
        .drop("split"),
        allowMissingColumns=True,
    )
    stage_stats = describe_groups(
        with_stage, "stage", {"needs_review_rate": F.col("needs_review")}, k
    )
    all_stages = create_values_df(raw.sparkSession, "stage", STAGES).join(
        stage_stats, "stage", "full"
    )
    return all_stages.fillna(
        {"n_rows": 0, **dict.fromkeys(TOP_VALUE_COLUMNS.values(), "")}
    )


def get_first_rows_per_split(df: DataFrame, k: int = 5) -> DataFrame:
    """Return ``split``, ``row_no`` and ``ingest_seq`` for up to ``k`` earliest rows in each of train, val and test."""
    order = [F.asc_nulls_last("created_ts"), "ingest_seq"]
    return top_k_per_group(
        filter_splits(df, *SPLITS), ["split"], order, k, "row_no"
    ).select("split", "row_no", "ingest_seq")


def profile_lengths(df: DataFrame) -> DataFrame:
    """Compute the row count, share of bin, mean length and review count per ``len_bin`` and human score.

    ``df`` must already have quality flags and length bins.
    """
    return (
        df.groupBy("len_bin", "human_score")
        .agg(
            F.count("*").alias("n"),
            F.avg("text_length").alias("mean_length"),
            F.count_if("needs_review").alias("n_needs_review"),
        )
        .withColumn(
            "share_of_bin", F.col("n") / F.sum("n").over(Window.partitionBy("len_bin"))
        )
        .select(
            "len_bin",
            "human_score",
            "n",
            "share_of_bin",
            "mean_length",
            "n_needs_review",
        )
    )
