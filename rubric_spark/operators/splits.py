"""Leakage-safe train, val and test splits.

Except for the approximate time split, every split has exact sizes and is independent of partitioning and row order.
Finding the boundaries runs a few small jobs on the key columns only. Labelling the rows is then a projection, so key
skew adds no cost. Only splits that depend on per-key row counts or links between keys need a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.config import SplitConfig
from rubric_spark.functions.ordering import SHUFFLE_KEY_BITS, shuffle_key, time_key
from rubric_spark.operators.balancing import assign_keys_to_parts
from rubric_spark.operators.columns import (
    cast_to_strings,
    named,
    require_columns,
    unpivot_columns,
    make_unique_column_name,
)
from rubric_spark.operators.components import connected_components
from rubric_spark.operators.joins import lookup_join, salted_join
from rubric_spark.operators.ranking import assign_parts_by_rank

SPLITS = ("train", "val", "test")
UNASSIGNED = "unassigned"

# The initial histogram has 1,024 buckets of shuffle keys, or one bucket per 2**38 microseconds (about three days).
COARSE_KEY_BITS = SHUFFLE_KEY_BITS - 10
COARSE_TIME_BITS = 38


def add_split(
    df: DataFrame, config: SplitConfig = SplitConfig(), like: DataFrame | None = None
) -> DataFrame:
    """Add a ``split`` column, splitting by prompt, group or time according to ``config.mode``.

    If given, ``like`` is used to compute the split. It must hold the same rows, with key columns cheaper to scan.
    """
    like = df if like is None else like
    if config.mode == "time":
        return df.withColumn("split", build_time_split_column(like, config))
    key_col = config.prompt_col if config.mode == "by_prompt" else config.group_col
    if config.balance == "rows":
        return _split_by_row_fractions(df, like, key_col, config)
    return df.withColumn("split", build_key_split_column(like, key_col, config))


def _split_by_row_fractions(
    df: DataFrame, like: DataFrame, key_col: str, config: SplitConfig
) -> DataFrame:
    """Assign whole keys to test and then val, until no remaining train key fits within their target row counts."""

    def compute_target_sizes(num_rows: int) -> dict[str, int]:
        return {
            "test": round(num_rows * config.test_size),
            "val": round(num_rows * config.val_size),
        }

    join_col, part_col, salt_col = (
        make_unique_column_name(base_name, df) for base_name in ("key", "part", "lot")
    )
    holdout_keys = assign_keys_to_parts(
        like, key_col, compute_target_sizes, config.seed
    ).toDF(join_col, part_col)
    keyed_df, sizing_df = (
        table.withColumn(join_col, named(key_col)) for table in (df, like)
    )
    row_id = (
        named(config.order_col) if config.order_col in df.columns else F.xxhash64("*")
    )
    joined_df = lookup_join(
        keyed_df.withColumn(salt_col, row_id),
        holdout_keys,
        [join_col],
        salt_col,
        "left",
        sizing_df,
    )
    split = F.when(F.col(join_col).isNull(), UNASSIGNED).otherwise(
        F.coalesce(part_col, F.lit("train"))
    )
    return joined_df.withColumn("split", split).drop(join_col, part_col, salt_col)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose ``split`` is in ``splits``."""
    require_columns(df, "split")
    return df.filter(F.col("split").isin(*splits))


def split_frames(df: DataFrame) -> tuple[DataFrame, ...]:
    """Return the train, val and test DataFrames of a table with a ``split`` column."""
    return tuple(filter_splits(df, split) for split in SPLITS)


def build_key_split_column(
    df: DataFrame, key_col: str, config: SplitConfig = SplitConfig()
) -> Column:
    """Build a split column that assigns each key to exactly one split. Rows with a null key are ``unassigned``.

    Fractions apply to distinct keys, not rows. Test and then val each get at least one key, as long as keys remain.
    """
    require_columns(df, key_col)

    def compute_holdout_sizes(num_keys: int) -> list[int]:
        return [
            max(round(num_keys * fraction), 1)
            for fraction in (config.test_size, config.val_size)
        ]

    split_index = _assign_shuffled_keys(df, key_col, config.seed, compute_holdout_sizes)
    split = F.lit(list(reversed(SPLITS)))[split_index]
    return F.when(named(key_col).isNull(), UNASSIGNED).otherwise(split)


def add_folds(
    df: DataFrame, key_col: str, num_folds: int, seed: int = SplitConfig.seed
) -> DataFrame:
    """Add a 0-based ``fold`` column. Key counts per fold differ by at most one, and null keys get a null fold."""
    require_columns(df, key_col)
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    fold = _assign_shuffled_keys(
        df,
        key_col,
        seed,
        lambda num_keys: [
            (num_keys + index) // num_folds for index in range(num_folds)
        ],
    )
    return df.withColumn("fold", F.when(named(key_col).isNotNull(), fold))


def _assign_shuffled_keys(
    df: DataFrame, key_col: str, seed: int, sizes_fn: Callable[[int], Sequence[int]]
) -> Column:
    key = named(key_col)
    distinct_keys = df.select(key).filter(key.isNotNull()).distinct()
    return assign_parts_by_rank(
        distinct_keys, [shuffle_key(key, seed)], sizes_fn, COARSE_KEY_BITS
    )


def build_time_split_column(
    df: DataFrame, config: SplitConfig = SplitConfig(), require_train: bool = True
) -> Column:
    """Build a chronological split column: the earliest rows go to train and the latest to test. Null times sort last.

    Fractions apply to rows, so equal timestamps may fall on both sides of a boundary. Raises ``ValueError`` if the
    train split would be empty, unless ``require_train`` is false (e.g. when reporting on an empty table).
    """
    require_columns(df, config.time_col, config.order_col)

    def compute_split_sizes(num_rows: int) -> list[int]:
        holdout_sizes = [
            round(num_rows * fraction)
            for fraction in (config.val_size, config.test_size)
        ]
        if require_train and sum(holdout_sizes) >= num_rows:
            raise ValueError(
                f"A chronological split of {num_rows} rows leaves none for training"
            )
        return [num_rows - sum(holdout_sizes), *holdout_sizes]

    sort_keys = [
        time_key(named(config.time_col), df.schema[config.time_col].dataType),
        named(config.order_col),
    ]
    return F.lit(list(SPLITS))[
        assign_parts_by_rank(df, sort_keys, compute_split_sizes, COARSE_TIME_BITS)
    ]


def split_at_estimated_times(
    df: DataFrame, config: SplitConfig = SplitConfig(), accuracy: int = 2_000
) -> DataFrame:
    """Split chronologically at two approximate time quantiles, added as ``train_end`` and ``val_end``.

    Equal timestamps stay in the same split, so sizes are approximate. Rows with a null time are ``unassigned``. The
    cutoffs are computed eagerly, so every later action on the result sees the same split.
    """
    require_columns(df, config.time_col)
    time = named(config.time_col)
    probabilities = [1 - config.val_size - config.test_size, 1 - config.test_size]
    data_type = df.schema[config.time_col].dataType
    times = df.select(
        time.alias("time"), time_key(time, data_type).cast("double").alias("key")
    ).dropna()
    # approxQuantile merges the per-task sketches in a tree, whereas an aggregate would merge them all in one task.
    quantiles = times.approxQuantile("key", probabilities, 1 / accuracy) or [
        None
    ] * len(probabilities)
    # Collect the cutoffs as strings to avoid time zone conversion on the round trip through Python.
    cutoffs = times.agg(
        *(
            F.max(F.when(F.col("key") == quantile, F.col("time"))).cast("string")
            for quantile in quantiles
        )
    ).first()
    train_end, val_end = (F.lit(cutoff).cast(data_type) for cutoff in cutoffs)
    split = (
        F.when(time.isNull(), UNASSIGNED)
        .when(time <= train_end, "train")
        .when(time <= val_end, "val")
    )
    return df.withColumns(
        {"train_end": train_end, "val_end": val_end, "split": split.otherwise("test")}
    )


def split_by_linked_groups(
    df: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Split so that neither a prompt nor a group member, such as a student, spans two splits.

    Rows that share either are linked, and each connected component stays in one split. Adds ``group_id`` (the
    component's minimum ``config.order_col``), ``group_rows`` (its row count) and ``split``. Fractions apply to
    components, not rows.
    """
    order_col = config.order_col
    require_columns(df, config.prompt_col, config.group_col, order_col)
    # Members and prompts are graph nodes, namespaced by a one-letter prefix. A row with neither is its own node.
    member_node, prompt_node, row_node = (
        F.concat(F.lit(prefix), named(name).cast("string"))
        for prefix, name in (
            ("m", config.group_col),
            ("p", config.prompt_col),
            ("r", order_col),
        )
    )
    components = connected_components(
        df.select(member_node.alias("a"), prompt_node.alias("b")).dropna().distinct()
    )

    keyed_df = df.withColumn("_node", F.coalesce(member_node, prompt_node, row_node))
    nodes = runtime.materialize(
        keyed_df.groupBy("_node")
        .agg(F.min(order_col).alias("first_row"), F.count("*").alias("n"))
        .join(components.withColumnRenamed("node", "_node"), "_node", "left")
        .withColumn("component", F.coalesce("component", "_node")),
        "linked-nodes",
    )
    groups = nodes.groupBy("component").agg(
        F.min("first_row").alias("group_id"), F.sum("n").alias("group_rows")
    )
    group_splits = groups.withColumn(
        "split", build_key_split_column(groups, "group_id", config)
    )
    node_splits = salted_join(
        nodes.select("_node", "component"), group_splits, ["component"], "_node"
    )
    return salted_join(
        keyed_df, node_splits.drop("component"), ["_node"], order_col
    ).drop("_node")


def audit_leakage(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """For each key column and held-out split, count the keys that also occur in train and the rows with those keys."""
    require_columns(df, "split", *key_cols)
    key_counts = (
        df.select(
            "split", unpivot_columns("key_column", "key", cast_to_strings(*key_cols))
        )
        .filter(F.col("key").isNotNull())
        .groupBy("key_column", "key")
        .agg(*[F.count_if(F.col("split") == split).alias(split) for split in SPLITS])
    )

    def build_leakage_stats(key_col: str, split: str) -> Column:
        is_in_split = (F.col("key_column") == key_col) & (F.col(split) > 0)
        is_leaked = is_in_split & (F.col("train") > 0)
        return F.struct(
            F.lit(key_col).alias("key_column"),
            F.lit(split).alias("split"),
            F.coalesce(F.sum(F.when(is_in_split, F.col(split))), F.lit(0)).alias(
                "n_rows"
            ),
            F.count_if(is_in_split).alias("n_keys"),
            F.count_if(is_leaked).alias("leaked_keys"),
            F.coalesce(F.sum(F.when(is_leaked, F.col(split))), F.lit(0)).alias(
                "leaked_rows"
            ),
        )

    leakage_stats = F.array(
        *[
            build_leakage_stats(key_col, split)
            for key_col in key_cols
            for split in SPLITS[1:]
        ]
    )
    return (
        key_counts.agg(leakage_stats.alias("findings"))
        .select(F.inline("findings"))
        .withColumn("leaked_row_share", F.try_divide("leaked_rows", "n_rows"))
    )
