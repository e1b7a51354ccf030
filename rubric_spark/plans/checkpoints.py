"""Train a scorer with a checkpoint after each epoch.

The input is deduplicated responses with a ``split`` column. Test rows are never read.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.modeling.scorer import FEATURES_COL, add_features, filter_labelled
from rubric_spark.modeling.selection import Measures, best_by_kappa, measure
from rubric_spark.modeling.stepwise import StepwiseScorer, TrainingConfig
from rubric_spark.operators.columns import create_literal_df
from rubric_spark.operators.splits import filter_splits
from rubric_spark.sources.store import Table, Versions, write_report

_ROW_COLUMNS = ["ingest_seq", "split", "human_score"]
_HISTORY_SCHEMA = """
    epoch int, n_train long, n_val long, weighted_kappa double, adjacent_acc double, accuracy double, is_best boolean
"""


def train_in_epochs(
    df: DataFrame,
    output: str,
    initial_scorer: StepwiseScorer,
    training_config: TrainingConfig = TrainingConfig(),
    preformatted: bool = False,
) -> DataFrame:
    """Train ``initial_scorer`` on the labelled train rows and save the epoch with the best val kappa as ``model``.

    After each epoch, the validation predictions and then the weights are written under ``checkpoints``. A rerun with
    the same ``output`` resumes from the last complete checkpoint and may request more epochs. Returns one row per
    epoch. If ``preformatted`` is set, the existing ``model_text`` column is used as is.
    """
    spark = df.sparkSession
    config = initial_scorer.config
    features_df = add_features(
        filter_labelled(filter_splits(df, "train", "val"), config.num_labels),
        config,
        preformatted,
    )
    partitioned_df = features_df.select(*_ROW_COLUMNS, FEATURES_COL).repartition(
        runtime.estimate_task_slots(spark), "ingest_seq"
    )
    with runtime.cached(
        partitioned_df.sortWithinPartitions("ingest_seq")
    ) as examples_df:
        run_signature = _build_run_signature(
            examples_df, initial_scorer, training_config
        )
        history = _run_epochs(
            examples_df, output, initial_scorer, training_config, run_signature
        )
    best_epoch = best_by_kappa(history)
    StepwiseScorer.load(
        spark, f"{_get_checkpoint_path(output, best_epoch)}/model"
    ).save(spark, f"{output}/model")
    write_report(
        spark,
        output,
        {
            "settings": asdict(config),
            **run_signature,
            "epochs": history,
            "best_epoch": best_epoch,
        },
    )
    summary_rows = [
        {
            "epoch": epoch,
            "n_train": run_signature["n_train"],
            "n_val": val_metrics["n"],
            "is_best": epoch == best_epoch,
            **val_metrics,
        }
        for epoch, val_metrics in history.items()
    ]
    return create_literal_df(spark, _HISTORY_SCHEMA, summary_rows)


def _build_run_signature(
    examples_df: DataFrame,
    initial_scorer: StepwiseScorer,
    training_config: TrainingConfig,
) -> dict[str, Any]:
    """Build the signature a checkpoint must match to be resumed: initial model, settings and data checksum."""
    n_train, checksum = examples_df.agg(
        F.count_if(F.col("split") == "train"), F.bit_xor(F.xxhash64("*"))
    ).first()
    if n_train == 0:
        raise ValueError("There are no labelled rows to train on")
    settings = {
        name: value
        for name, value in asdict(training_config).items()
        if name != "epochs"
    }
    return {
        "start": initial_scorer.model_id,
        "training": settings,
        "n_train": n_train,
        "checksum": checksum,
    }


def _run_epochs(
    examples_df: DataFrame,
    output: str,
    initial_scorer: StepwiseScorer,
    training_config: TrainingConfig,
    run_signature: dict[str, Any],
) -> dict[int, Measures]:
    spark = examples_df.sparkSession
    scorer, history = initial_scorer, {}
    for epoch in range(1, training_config.epochs + 1):
        checkpoint_path = _get_checkpoint_path(output, epoch)
        checkpoint = Versions(spark, f"{checkpoint_path}/model").last_commit()
        if checkpoint is None:
            scorer = scorer.after_epoch(
                filter_splits(examples_df, "train"), epoch, training_config
            )
            history[epoch] = _evaluate_on_validation(
                scorer, filter_splits(examples_df, "val"), checkpoint_path
            )
            scorer.save(
                spark, f"{checkpoint_path}/model", run=run_signature, val=history[epoch]
            )
        elif checkpoint["run"] == run_signature:
            scorer, history[epoch] = (
                StepwiseScorer.load(spark, f"{checkpoint_path}/model"),
                checkpoint["val"],
            )
        else:
            raise ValueError(
                f"{checkpoint_path} comes from other rows, settings or start weights; use a new output folder"
            )
    return history


def _get_checkpoint_path(output: str, epoch: int) -> str:
    return f"{output}/checkpoints/epoch-{epoch}"


def _evaluate_on_validation(
    scorer: StepwiseScorer, val_df: DataFrame, checkpoint_path: str
) -> Measures:
    predictions_df = Table(
        val_df.sparkSession, f"{checkpoint_path}/val_predictions"
    ).replace(scorer.score_features(val_df, _ROW_COLUMNS))
    return measure(predictions_df, "split", ["val"])["val"]
