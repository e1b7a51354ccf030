"""Incremental loads, one delivery at a time. Each job writes only new data and is safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import files, runtime
from rubric_spark.config import PromptConfig, QualityConfig, SplitConfig
from rubric_spark.functions.text import normalize
from rubric_spark.operators.columns import require_columns
from rubric_spark.operators.dedupe import deduplicate_with_counts, flag_first_occurrence
from rubric_spark.operators.evaluation import (
    PREDICTION_KEY,
    PREDICTION_RECENCY_ORDER,
    get_latest_predictions,
    is_publishable,
)
from rubric_spark.operators.joins import salted_join
from rubric_spark.operators.model_input import add_model_text
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.reconcile import ControlTotalsObserver, ControlTotals
from rubric_spark.operators.splits import build_key_split_column
from rubric_spark.sources.key_index import KeyIndex
from rubric_spark.sources.store import KeyedTable, Load, Table


def merge_delivery(
    responses: DataFrame,
    delivery_name: str,
    output: str,
    quality: QualityConfig = QualityConfig(),
    prompt: PromptConfig = PromptConfig(),
) -> DataFrame:
    """Prepare a delivery's rows with new ids, append them to the stored table, and return the table.

    The merge is insert-only: resent rows go to ``duplicates``, even if their content differs. A delivery may include
    extra columns, such as its own flags. An already loaded delivery is skipped, and reusing a name for different rows
    raises ``ValueError``. Ids are checked against an index, so the stored rows are neither read nor shuffled. The new
    rows are committed only if they and the duplicates together reconcile with the delivery.
    """
    require_columns(responses, *quality.required_cols)
    spark = responses.sparkSession
    observer = ControlTotalsObserver(responses)
    table = Table(spark, f"{output}/responses")
    duplicates_table = Table(spark, f"{output}/duplicates")
    load = Load.of(delivery_name, observer.rows)
    if table.has_load(load):
        return table.read()

    def reconcile(written_df: DataFrame) -> None:
        duplicates_df = duplicates_table.read().filter(
            F.col("delivery") == delivery_name
        )
        observer.reconcile(
            {
                "responses": ControlTotals.of(written_df),
                "duplicates": ControlTotals.of(duplicates_df),
            }
        )

    delivery_df = responses.withColumn("delivery", F.lit(delivery_name))
    with runtime.cached(
        deduplicate_with_counts(responses.select("response_id", "ingest_seq"))
    ) as deduplicated_df:
        new_seqs_df = runtime.materialize(
            _get_id_index(table).unseen(deduplicated_df).select("ingest_seq"),
            "arrivals",
        )
    # Write the duplicates first: until the delivery is committed to the main table, a retry finds the same duplicates.
    duplicates_table.append(
        delivery_df.join(new_seqs_df, "ingest_seq", "left_anti"), load
    )
    new_rows_df = runtime.repartition_if_small(delivery_df).join(
        new_seqs_df, "ingest_seq", "left_semi"
    )
    table.append(
        add_model_text(add_quality_flags(new_rows_df, quality), prompt), load, reconcile
    )
    return table.read()


def screen_delivery(responses: DataFrame, output: str) -> DataFrame:
    """Dry-run :func:`merge_delivery`, classifying each row of a delivery without merging it or reading any text.

    ``outcome`` is ``new``, ``repeated`` within the delivery, or ``resent`` if the id is already stored. ``kept_seq`` is
    the ``ingest_seq`` of the row retained for the id, and ``kept_delivery`` is the earlier delivery it came in, if any.
    """
    require_columns(responses, "ingest_seq", "response_id")
    index = _get_id_index(Table(responses.sparkSession, f"{output}/responses"))
    # Wrap the id in a struct to make the join key null-safe.
    keys_df = responses.select(
        "ingest_seq", "response_id", F.struct("response_id").alias("id")
    )
    with runtime.cached(deduplicate_with_counts(keys_df)) as deduplicated_df:
        kept_seq = F.coalesce("stored.ingest_seq", "ingest_seq").alias("kept_seq")
        retained_df = index.look_up(deduplicated_df).select(
            "id", F.col("stored.delivery").alias("kept_delivery"), kept_seq
        )
        retained_df = runtime.materialize(retained_df, "holders")
    outcome = F.when(F.col("kept_delivery").isNotNull(), "resent").when(
        F.col("kept_seq") == F.col("ingest_seq"), "new"
    )
    return salted_join(keys_df, retained_df, ["id"], "ingest_seq").select(
        "ingest_seq",
        "response_id",
        outcome.otherwise("repeated").alias("outcome"),
        "kept_delivery",
        "kept_seq",
    )


def _get_id_index(responses_table: Table) -> KeyIndex:
    return KeyIndex(responses_table, "response_id", ["delivery", "ingest_seq"])


def get_published_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of latest scores per model and response. Late-arriving older scores never replace newer ones."""
    return KeyedTable(
        spark, f"{output}/scores", PREDICTION_KEY, PREDICTION_RECENCY_ORDER
    )


def publish_scores(
    predictions: DataFrame, load_name: str, output: str, compact: bool = False
) -> DataFrame:
    """Upsert a load of predictions and return the current scores. Rows missing an id or score go to ``set_aside``.

    With ``compact``, the table is then rewritten as one directory with one row per key, for readers that do not use
    this library. Reusing a load name for different rows raises ``ValueError``.
    """
    spark = predictions.sparkSession
    load = Load.of(load_name, predictions)
    Table(spark, f"{output}/set_aside").append(
        predictions.filter(~is_publishable()), load
    )
    scores_table = get_published_scores_table(spark, output)
    scores_table.upsert(get_latest_predictions(predictions), load)
    if compact:
        scores_table.compact()
    return scores_table.read()


def extend_split_table(
    responses: DataFrame,
    delivery_name: str,
    output: str,
    config: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Assign a split to the delivery's new group keys and return the full assignment table.

    New keys are split independently and existing assignments never change, so a key used in training cannot leak into
    test later. New keys are found through an index, so the stored assignments are not shuffled.
    """
    group_col = config.group_col
    require_columns(responses, group_col)
    table = Table(responses.sparkSession, f"{output}/assignment")
    with runtime.cached(responses.select(group_col).dropna().distinct()) as keys_df:
        new_keys_df = runtime.materialize(
            KeyIndex(table, group_col).unseen(keys_df), "newcomers"
        )
    assignments_df = new_keys_df.withColumns(
        {
            "split": build_key_split_column(new_keys_df, group_col, config),
            "delivery": F.lit(delivery_name),
        }
    )
    table.append(assignments_df, Load.of(delivery_name, responses.select(group_col)))
    return table.read()


def record_lineage(deliveries: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write each received row's source file, run id, text hashes, and whether deduplication retained it.

    ``deliveries`` must be file-backed DataFrames, earliest first. The run's settings go to ``runs/<run_id>.json``.
    """
    run_id = runtime.new_run_id()
    lineage_dfs = []
    for delivery_no, (name, df) in enumerate(deliveries.items()):
        require_columns(df, "ingest_seq", "response_id", "response_text")
        lineage_dfs.append(
            df.select(
                F.lit(delivery_no).alias("delivery_no"),
                F.lit(name).alias("delivery"),
                "ingest_seq",
                "response_id",
                F.col("_metadata.file_path").alias("source_file"),
                F.lit(run_id).alias("run_id"),
                F.sha2("response_text", 256).alias("raw_hash"),
                F.sha2(normalize(F.col("response_text")), 256).alias("norm_hash"),
            )
        )
    order_cols = ["delivery_no", "ingest_seq"]
    lineage_df = flag_first_occurrence(
        reduce(DataFrame.unionByName, lineage_dfs), order=order_cols
    ).drop("delivery_no")
    spark = lineage_df.sparkSession
    settings = {
        "deliveries": list(deliveries),
        "key": "response_id",
        "order": order_cols,
        "hash": "SHA-256",
    }
    files.write_json(spark, f"{output}/runs/{run_id}.json", settings)
    return Table(spark, f"{output}/lineage").replace(lineage_df)
