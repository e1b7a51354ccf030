"""Agreement between human and predicted scores: accuracy, adjacent accuracy and Cohen's kappa.

Only the first aggregation scans all rows, reducing them to confusion counts per group. Later steps use those
counts, so the computation scales to both heavily skewed groups and millions of small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark.operators.columns import named, require_columns

SLICE_METRICS = ("n", "strict_acc", "adjacent_acc", "weighted_kappa")

# Aggregations over a group's confusion matrix cells. ``_pairs`` counts the pairs with labels ``_true`` and ``_pred``,
# whose ranks are ``_i`` and ``_j``. Each kappa is 1 - observed / expected, where observed is n times the total pair
# distance and expected is the total distance over all n * n combinations of human and predicted scores. The
# denominator is expressed as sums over the cells to avoid a cross join.
_METRIC_EXPRESSIONS = {
    "n": "coalesce(sum(_rows) FILTER (WHERE _true IS NOT NULL), 0)",
    "n_skipped": "coalesce(sum(_rows) FILTER (WHERE _true IS NULL), 0)",
    "strict_acc": "try_divide(sum(if(_pred = _true, _pairs, 0)), sum(_pairs))",
    "adjacent_acc": "try_divide(sum(if(abs(_pred - _true) <= 1, _pairs, 0)), sum(_pairs))",
    "weighted_kappa": """1 - try_divide(
        sum(_pairs) * sum(_pairs * (_i - _j) * (_i - _j)),
        sum(_pairs) * sum(_pairs * (_i * _i + _j * _j)) - 2 * sum(_pairs * _i) * sum(_pairs * _j))""",
    "linear_kappa": "1 - try_divide(sum(_pairs) * sum(_pairs * abs(_i - _j)), sum(_pairs * _signed_ranks))",
    "unweighted_kappa": """1 - try_divide(
        sum(_pairs) * sum(if(_i = _j, 0, _pairs)),
        sum(_pairs) * sum(_pairs) - sum(_pairs * _equal_predictions))""",
    "mean_error": "try_divide(sum(_pairs * (_pred - _true)), sum(_pairs))",
}


def compute_confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    y_true: str = "y_true",
    y_pred: str = "y_pred",
) -> DataFrame:
    """Return the row count ``n`` for each combination of ``y_true`` and ``y_pred`` per group, including nulls."""
    require_columns(df, *group_cols, y_true, y_pred)
    return df.groupBy(
        *group_cols, named(y_true).alias("y_true"), named(y_pred).alias("y_pred")
    ).agg(F.count("*").alias("n"))


def filter_complete_pairs(
    df: DataFrame, y_true: str = "y_true", y_pred: str = "y_pred"
) -> DataFrame:
    """Return the rows where both the human and the predicted score are non-null."""
    require_columns(df, y_true, y_pred)
    return df.filter(named(y_true).isNotNull() & named(y_pred).isNotNull())


def agreement(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    y_true: str = "y_true",
    y_pred: str = "y_pred",
    weight: str | None = None,
) -> DataFrame:
    """Compute all agreement metrics per group. For pre-aggregated input, ``weight`` names the count column.

    ``n`` counts the complete pairs and ``n_skipped`` the rows missing a score. The metrics are ``strict_acc``,
    ``adjacent_acc`` (at most one point apart), ``mean_error`` (predicted minus human), and kappa as
    ``weighted_kappa`` (quadratic), ``linear_kappa`` and ``unweighted_kappa``. Kappa uses distances between the
    ranks of the labels present in the group, and is null if only one label is present.
    """
    require_columns(df, *group_cols, y_true, y_pred)
    is_complete = named(y_true).isNotNull() & named(y_pred).isNotNull()
    true_score, pred_score = (
        F.when(is_complete, named(name)).cast("double") for name in (y_true, y_pred)
    )
    grouped = df.groupBy(
        *group_cols, true_score.alias("_true"), pred_score.alias("_pred")
    )
    ranked_df = _rank_labels(
        grouped.agg((F.sum(weight) if weight else F.count("*")).alias("_rows")),
        group_cols,
    )
    return ranked_df.groupBy(*group_cols).agg(
        *[
            F.expr(f"{formula} AS {name}")
            for name, formula in _METRIC_EXPRESSIONS.items()
        ]
    )


def _rank_labels(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the two label ranks and the expected-disagreement terms to each confusion matrix cell.

    Each cell is exploded into a human row and a predicted row, so a single window ranks both sets of labels. In a
    sum of absolute distances, a rank is added once for each lower score on the other side and subtracted once for
    each higher one; cumulative sums provide both counts.
    """
    label_window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last("_label"))
    is_human = F.expr("_side = 0")
    side_totals = [F.sum(F.expr(f"if(_side = {side}, _pairs, 0)")) for side in (0, 1)]

    def count_other_side(start: int, end: int) -> Column:
        frame = label_window.rangeBetween(start, end)
        return F.when(is_human, side_totals[1].over(frame)).otherwise(
            side_totals[0].over(frame)
        )

    exploded_df = confusion_df.selectExpr(
        "*",
        "if(_true IS NULL, 0, double(_rows)) AS _pairs",
        "posexplode(array(_true, _pred)) AS (_side, _label)",
    ).withColumns(
        {
            "_rank": F.dense_rank().over(label_window),
            "_up_to": count_other_side(Window.unboundedPreceding, Window.currentRow),
            "_equal": count_other_side(Window.currentRow, Window.currentRow),
            "_all": count_other_side(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
    )
    return exploded_df.groupBy(*group_cols, "_true", "_pred", "_rows", "_pairs").agg(
        F.expr("max(_rank - 1D) FILTER (WHERE _side = 0) AS _i"),
        F.expr("max(_rank - 1D) FILTER (WHERE _side = 1) AS _j"),
        F.expr(
            "sum((_rank - 1) * ((_up_to - _equal) - (_all - _up_to))) AS _signed_ranks"
        ),
        F.expr("max(_equal) FILTER (WHERE _side = 0) AS _equal_predictions"),
    )


def evaluate_by_slice(
    df: DataFrame,
    slice_cols: Sequence[str],
    y_true: str = "y_true",
    y_pred: str = "y_pred",
) -> DataFrame:
    """Return ``SLICE_METRICS`` for each slice with a complete pair, largest first. Nulls form their own slice."""
    metrics_df = agreement(
        filter_complete_pairs(df, y_true, y_pred), slice_cols, y_true, y_pred
    )
    return metrics_df.select(*slice_cols, *SLICE_METRICS).orderBy(
        F.desc("n"), *slice_cols
    )


def compute_confusion_rates(
    df: DataFrame,
    group_cols: Sequence[str],
    y_true: str = "y_true",
    y_pred: str = "y_pred",
) -> DataFrame:
    """Return confusion counts with rates normalized by human score (recall) and by predicted score (precision)."""
    confusion_df = compute_confusion_counts(
        filter_complete_pairs(df, y_true, y_pred), group_cols, y_true, y_pred
    )
    totals = {
        side: F.sum("n").over(Window.partitionBy(*group_cols, f"y_{side}"))
        for side in ("true", "pred")
    }
    return confusion_df.withColumns(
        {f"share_of_{side}": F.col("n") / total for side, total in totals.items()}
    )
