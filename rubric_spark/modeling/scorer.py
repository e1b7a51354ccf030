"""A linear rubric scorer: multinomial logistic regression on the hashed terms of a response.

MLlib is used for small training sets with a small vocabulary. It collects the full gradient on every iteration, and
more rows need more iterations, so larger problems use :mod:`~rubric_spark.modeling.sharded` with the same loss.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import files, runtime
from rubric_spark.config import NUM_LABELS, PromptConfig, restore
from rubric_spark.functions.scores import argmax, is_valid_label
from rubric_spark.functions.text import text_or_empty
from rubric_spark.modeling.sharded import fit_in_shards
from rubric_spark.modeling.weights import weights_of
from rubric_spark.operators.columns import require_columns
from rubric_spark.operators.model_input import add_model_text
from rubric_spark.sources.store import Versions

FEATURES_COL = "features"
# Caps the broadcast weights at about four million per label.
MAX_HASH_BITS = 22
ROWS_PER_GRADIENT = 6_000
# MLlib collects gradients to the driver, so it is only used within these weight and row limits.
MAX_COLLECTED_WEIGHTS = 100_000
MAX_MLLIB_ROWS = 50_000


@dataclass(frozen=True)
class ScorerConfig:
    """Feature extraction and training settings for a scorer.

    Words are hashed to ``2 ** hash_bits`` features, and only those seen in training get weights. ``l2`` scales the
    penalty against the summed loss rather than the mean, so one value suits both small and large training sets.
    Training stops once the loss converges to within ``tolerance``; ``max_iter`` only guards against non-convergence.
    ``prompt`` is saved with the model so that inputs are formatted the same way in training and scoring.
    """

    num_labels: int = NUM_LABELS
    hash_bits: int = 20
    l2: float = 10.0
    tolerance: float = 1e-3
    max_iter: int = 1000
    prompt: PromptConfig = PromptConfig()

    def __post_init__(self) -> None:
        if self.num_labels < 2:
            raise ValueError("A scorer needs at least two labels")
        if not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be between 1 and {MAX_HASH_BITS}")

    def describe(self) -> str:
        return f"{self.prompt.mode} layout, 2^{self.hash_bits} features, l2={self.l2}, tolerance {self.tolerance}"


def filter_labelled(df: DataFrame, num_labels: int = NUM_LABELS) -> DataFrame:
    """Return the rows whose ``human_score`` is a valid rubric label."""
    require_columns(df, "human_score")
    return df.filter(is_valid_label(F.col("human_score"), num_labels))


def hash_terms(text: Column, config: ScorerConfig) -> Column:
    """Hash each lower-cased word and punctuation mark in the full text to a feature id."""
    terms = F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{N}]+|\S"), 0
    )
    return F.transform(
        terms, lambda term: F.pmod(F.hash(term), F.lit(2**config.hash_bits))
    )


def with_features(df: DataFrame, terms: Column) -> DataFrame:
    """Add ``features``: the distinct hashed terms or token ids, plus a length bucket (two buckets per doubling)."""
    # Term ids are non-negative, so the negative length bucket cannot collide with one.
    length_bucket = (-1 - F.floor(2 * F.log2(F.size(FEATURES_COL) + 1))).cast("int")
    return df.withColumn(FEATURES_COL, terms).withColumn(
        FEATURES_COL, F.array_union(FEATURES_COL, F.array(length_bucket))
    )


def add_features(
    responses: DataFrame, config: ScorerConfig, formatted: bool = False
) -> DataFrame:
    """Add ``model_text`` and its ``features``. If ``formatted`` is set, use the existing ``model_text`` column.

    Features are computed independently for each row, so they cause no data leakage.
    """
    df = responses if formatted else add_model_text(responses, config.prompt)
    require_columns(df, "model_text")
    return with_features(df, hash_terms(F.col("model_text"), config))


@dataclass(frozen=True)
class Scorer:
    """A fitted scorer, with its training row count, iteration count and the model id that stored scores reference.

    ``features`` holds the sorted feature ids seen in training. ``weights`` has a row per feature, a column per label.
    """

    config: ScorerConfig
    features: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    n_train: int
    iterations: int
    model_id: str

    name = "linear"

    @classmethod
    def fit(cls, responses: DataFrame, config: ScorerConfig = ScorerConfig()) -> Scorer:
        """Fit on all labelled responses."""
        return cls.fit_each(responses, [config])[0]

    @classmethod
    def fit_each(
        cls, responses: DataFrame, configs: Sequence[ScorerConfig]
    ) -> list[Scorer]:
        """Fit one scorer per config concurrently. Configs that differ only in training settings share features."""
        with ExitStack() as exit_stack:

            @cache
            def get_training_df(feature_config: ScorerConfig) -> DataFrame:
                features_df = add_features(
                    filter_labelled(responses, feature_config.num_labels),
                    feature_config,
                )
                return exit_stack.enter_context(
                    runtime.cached(features_df.select(FEATURES_COL, "human_score"))
                )

            jobs = [
                (
                    get_training_df(replace(config, l2=0, tolerance=0, max_iter=0)),
                    config,
                )
                for config in configs
            ]
            return runtime.run_concurrently(
                responses.sparkSession, lambda job: cls.fit_features(*job), jobs
            )

    @classmethod
    def fit_features(cls, train_df: DataFrame, config: ScorerConfig) -> Scorer:
        """Fit on rows that have ``features`` and a valid ``human_score``."""
        # Materialize to truncate the lineage; otherwise every task in every iteration receives the full upstream plan.
        train_df = runtime.materialize(
            train_df.select(FEATURES_COL, "human_score"), "examples"
        )
        label_counts = dict(train_df.groupBy("human_score").count().collect())
        if not label_counts:
            raise ValueError("There are no labelled rows to fit a scorer on")
        n_train = sum(label_counts.values())
        n_features = train_df.select(F.explode(FEATURES_COL)).distinct().count()
        if (
            n_features * config.num_labels <= MAX_COLLECTED_WEIGHTS
            and n_train <= MAX_MLLIB_ROWS
        ):
            *parameters, iterations = _fit_with_mllib(train_df, n_train, config)
        else:
            class_sizes = np.array(
                [label_counts.get(label, 0) for label in range(config.num_labels)]
            )
            hyperparams = config.l2, config.tolerance, config.max_iter
            *parameters, iterations = fit_in_shards(
                train_df, class_sizes, n_features, *hyperparams
            )
        return cls(config, *parameters, n_train, iterations, runtime.new_run_id())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load the latest scorer at ``path``, from either a weights archive or an MLlib pipeline."""
        versions = Versions(spark, path)
        commit = versions.require_commit()
        version_dir = versions.folder(commit["version"])
        if files.exists(spark, f"{version_dir}/weights.npz"):
            arrays = np.load(
                io.BytesIO(files.read_bytes(spark, f"{version_dir}/weights.npz"))
            )
            parameters = arrays["features"], arrays["weights"], arrays["intercepts"]
        else:
            parameters = _extract_parameters(PipelineModel.load(version_dir))
        config = restore(ScorerConfig, commit["settings"])
        return cls(
            config,
            *parameters,
            commit["n_train"],
            commit["iterations"],
            commit["model_id"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        archive = io.BytesIO()
        np.savez(
            archive,
            features=self.features,
            weights=self.weights,
            intercepts=self.intercepts,
        )
        Versions(spark, path).commit(
            {"kind": self.name, **self.facts()},
            lambda version_dir: files.write_bytes(
                spark, f"{version_dir}/weights.npz", archive.getvalue()
            ),
        )

    def facts(self) -> dict[str, Any]:
        """Return model metadata for reports. ``converged`` is false if training reached ``max_iter``."""
        return {
            "model_id": self.model_id,
            "settings": asdict(self.config),
            "n_train": self.n_train,
            "iterations": self.iterations,
            "converged": self.iterations < self.config.max_iter,
        }

    def predict(self, responses: DataFrame) -> DataFrame:
        """Add ``probabilities``, the most likely score as ``y_pred``, and its probability as ``confidence``."""
        return self.predict_features(add_features(responses, self.config)).drop(
            FEATURES_COL
        )

    def score(self, responses: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with ``y_pred`` and ``confidence``."""
        return self.predict(responses).select(*keep, "y_pred", "confidence")

    def predict_features(self, df: DataFrame) -> DataFrame:
        """Add the :meth:`predict` columns to rows that already have ``features``."""
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )
        # The intercept is infinite when all training rows have the same label, so clamp it to a finite value.
        intercepts = np.nan_to_num(self.intercepts)

        @F.arrow_udf("array<double>")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                encoded, row_indices = (
                    batch.flatten().dictionary_encode(),
                    pc.list_parent_indices(batch).to_numpy(),
                )
                weights, codes = (
                    weights_of(encoded.dictionary.to_numpy(), *broadcast_model.value),
                    encoded.indices.to_numpy(),
                )
                logits = np.column_stack(
                    [
                        np.bincount(row_indices, label_weights[codes], len(batch))
                        for label_weights in weights.T
                    ]
                )
                logits = logits + intercepts
                exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
                probs = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
                yield pa.FixedSizeListArray.from_arrays(probs, len(intercepts)).cast(
                    pa.list_(pa.float64())
                )

        prediction_cols = {
            "y_pred": argmax(F.col("probabilities")),
            "confidence": F.array_max("probabilities"),
        }
        return df.withColumn("probabilities", predict_proba(FEATURES_COL)).withColumns(
            prediction_cols
        )


def _fit_with_mllib(
    train_df: DataFrame, n_train: int, config: ScorerConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    # Declare the number of classes so that labels absent from the training data still get a probability.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": config.num_labels}}
    label = F.col("human_score").cast("double").alias("label", metadata=label_metadata)
    # Each partition sends a full gradient per iteration, so give each one a core and enough rows to justify the cost.
    num_partitions = min(
        runtime.estimate_task_slots(train_df.sparkSession),
        math.ceil(n_train / ROWS_PER_GRADIENT),
    )
    coalesced_df = train_df.select(
        F.col(FEATURES_COL).cast("array<string>").alias("_names"), label
    ).coalesce(num_partitions)
    vectorizer = CountVectorizer(
        inputCol="_names", outputCol="_vector", vocabSize=2 << MAX_HASH_BITS
    ).fit(coalesced_df)
    lr_model = LogisticRegression(
        featuresCol="_vector",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        family="multinomial",
        regParam=config.l2 / n_train,
        tol=config.tolerance,
        maxIter=config.max_iter,
        standardization=False,
    ).fit(vectorizer.transform(coalesced_df))
    return (
        *_extract_parameters(PipelineModel([vectorizer, lr_model])),
        lr_model.summary.totalIterations,
    )


def _extract_parameters(
    model: PipelineModel,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectorizer, lr_model = model.stages
    features = np.array(vectorizer.vocabulary, int)
    order = features.argsort()
    return (
        features[order],
        lr_model.coefficientMatrix.toArray().T[order],
        lr_model.interceptVector.toArray(),
    )
