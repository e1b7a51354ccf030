"""Document toxicity scoring with a bidirectional recurrent network over word and character features.

Each document is split into overlapping windows, and every window is scored. The document score starts from the
maximum window score, so a single insult in a long text is not averaged away. A learned correction then accounts for
how many other windows are toxic.

Labels are document-level, so training alternates between selecting each document's highest-scoring window and
training on those windows. In a toxic document that window contains the toxic content, and in a clean one it is the
hardest negative (Andrews et al., "Support vector machines for multiple-instance learning", 2002).

The model is fitted on a bounded sample of the labelled documents, broadcast, and applied without a shuffle.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import files, runtime
from rubric_spark.llm import recurrent
from rubric_spark.llm.batches import slices, sanitize_text_column, text_udf
from rubric_spark.llm.toxicity_inputs import (
    CHANNELS,
    NUM_SHARED_EMBEDDINGS,
    Windows,
    select_informative_features,
)
from rubric_spark.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_windows
from rubric_spark.modeling.descent import minimize
from rubric_spark.operators.columns import (
    named,
    require_columns,
    make_unique_column_name,
)

DEFAULT_TOXICITY_THRESHOLD = 0.3
_WINDOW_BATCH_SIZE = 512
# Document feature weights equivalent to max pooling over windows, and the strength of the L2 penalty towards them.
_MAX_POOLING_WEIGHTS = np.array([1.0, 0.0, 0.0, 0.0])
_L2_PENALTY = 1.0
# Initial standard deviation and learning rate multiplier of the shared embeddings. Each one represents many rare
# features, so both values are small to keep the network from using them to memorize training examples.
_SHARED_SPREAD, _SHARED_RATE = 0.002, 0.01


@dataclass(frozen=True)
class ToxicityConfig:
    """Network architecture and training hyperparameters.

    Training uses at most ``max_documents`` untruncated documents and ``max_bytes`` of text per class. ``max_features``
    limits the dedicated embeddings per channel, and therefore the model size; all other features use shared
    embeddings. One in every ``validate_one_in`` documents is held out to choose the number of epochs by early stopping:
    the search ends once ``patience`` consecutive epochs fail to reduce the validation loss by ``tolerance``. The model
    is then retrained on all documents.
    """

    window_words: int = 32
    stride: int = 24
    embedding_size: int = 8
    hidden_size: int = 8
    max_features: int = 50_000
    max_documents: int = 2_000
    max_bytes: int = 8 << 20
    validate_one_in: int = 5
    patience: int = 2
    tolerance: float = 0.002
    steps_per_pass: int = 100
    batch_size: int = 96
    learning_rate: float = 0.01
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window_words:
            raise ValueError(
                "stride must be between 1 and window_words, or words would be skipped"
            )
        if self.validate_one_in < 2 or self.patience < 1 or self.tolerance <= 0:
            raise ValueError(
                "validate_one_in must be at least 2, patience at least 1, and tolerance above 0"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    ``known`` holds each channel's vocabulary as feature hashes. ``weights`` holds the network weights and one embedding
    table per channel. A model trained without examples of both classes has no weights and scores every text 0.
    """

    known: dict[str, np.ndarray]
    weights: recurrent.Weights
    window_words: int
    stride: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ToxicityConfig = ToxicityConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels``. Row order and partitioning do not affect the model.

        Other label values, null ids and texts with no words are ignored. An id with both labels is treated as toxic.
        Exact and near duplicates count once.
        """
        trained = _train(
            *_drop_near_duplicates(
                _sample_training_documents(
                    docs, labels, config, id_col, text_col, label_col
                )
            ),
            config,
        )
        # Arrow's memory pool would otherwise retain the sample's memory for the lifetime of the application.
        pa.default_memory_pool().release_unused()
        return cls(*trained, config.window_words, config.stride)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file in NumPy ``.npz`` format."""
        archive = io.BytesIO()
        arrays = {
            f"{field}.{name}": value
            for field in ("known", "weights")
            for name, value in vars(self)[field].items()
        }
        np.savez(archive, windows=[self.window_words, self.stride], **arrays)
        files.write_bytes(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        arrays = np.load(io.BytesIO(files.read_bytes(spark, path)))
        fields = [
            {
                name.removeprefix(prefix): arrays[name]
                for name in arrays
                if name.startswith(prefix)
            }
            for prefix in ("known.", "weights.")
        ]
        return cls(*fields, *arrays["windows"].tolist())


def add_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    out_col: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score from 0 to 1, aggregated over all windows. Null texts and texts with no words score 0.

    Long texts are not truncated, duplicate rows get identical results, empty input yields empty output, and an
    existing ``out_col`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(texts, **broadcast_model.value))

    return docs.withColumn(
        out_col,
        text_udf(score_toxicity, pa.float64())(sanitize_text_column(docs, text_col)),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows with null or empty text are kept."""
    score_col = make_unique_column_name("toxicity", docs)
    return (
        add_toxicity(docs, model, text_col, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _scores(
    texts: pa.Array,
    known: dict[str, np.ndarray],
    weights: recurrent.Weights,
    window_words: int,
    stride: int,
) -> np.ndarray:
    scores = np.zeros(len(texts))
    if weights:
        windows = Windows.of(texts, known, window_words, stride)
        doc_features = _build_document_features(
            windows.texts, _compute_window_logits(windows, weights)
        )
        scores[np.unique(windows.texts)] = recurrent.sigmoid(
            doc_features @ weights["document"]
        )
    return scores


def _build_document_features(
    text_indices: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Return a row per text with words: max window logit, log of summed scores, log of window count, and intercept."""
    _, starts, counts = np.unique(text_indices, return_index=True, return_counts=True)
    log_sums = np.logaddexp.reduceat(-np.logaddexp(0, -logits), starts)
    return np.column_stack(
        [
            np.maximum.reduceat(logits, starts),
            log_sums,
            np.log(counts),
            np.ones(len(starts)),
        ]
    )


def _compute_window_logits(windows: Windows, weights: recurrent.Weights) -> np.ndarray:
    vectors = _embed(windows.features, weights)
    logits = np.empty(len(windows.words))
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        logits[batch] = recurrent.compute_logits(
            weights, vectors.take(windows.words[batch].T, axis=0)
        )
    return logits


def _embed(features: dict[str, pa.ListArray], weights: recurrent.Weights) -> np.ndarray:
    """Return one vector per word: the tanh of its summed feature embeddings, concatenated across channels."""
    channel_vectors = []
    for channel in CHANNELS:
        offsets, rows = features[channel].offsets.to_numpy(), features[
            channel
        ].values.to_numpy().astype(np.intp)
        pooled = np.zeros((len(offsets) - 1, weights[channel].shape[1]), np.float32)
        non_empty = np.flatnonzero(np.diff(offsets))
        pooled[non_empty] = np.tanh(
            [
                np.add.reduceat(column.take(rows), offsets[non_empty])
                for column in weights[channel].T
            ]
        ).T
        channel_vectors.append(pooled)
    return np.hstack(channel_vectors)


def _sample_training_documents(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig,
    id_col: str,
    text_col: str,
    label_col: str,
) -> pa.Table:
    """Sample ``text`` and ``toxic`` in seeded hash order, within the per-class document and byte limits."""
    require_columns(docs, id_col, text_col)
    require_columns(labels, id_col, label_col)
    label = named(label_col).try_cast("double")
    labelled = (
        labels.filter(named(id_col).isNotNull() & label.isin(0, 1))
        .groupBy(named(id_col).alias("id"))
        .agg(F.max(label == 1).alias("toxic"))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "id"))
    )
    toxic, clean = (
        labelled.filter(condition).orderBy("lot").limit(config.max_documents)
        for condition in ("toxic", "not toxic")
    )
    texts = docs.select(
        named(id_col).alias("id"), sanitize_text_column(docs, text_col).alias("text")
    )
    sampled = (
        texts.join(F.broadcast(toxic.union(clean)), "id")
        .groupBy("lot", "toxic")
        .agg(F.max("text").alias("text"))
    )
    with runtime.cached(sampled):
        remaining_bytes = {True: config.max_bytes, False: config.max_bytes}
        selected_keys = []
        for sample_key, is_toxic, num_bytes in sorted(
            sampled.select("lot", "toxic", F.octet_length("text")).collect()
        ):
            if num_bytes <= remaining_bytes[is_toxic]:
                remaining_bytes[is_toxic] -= num_bytes
                selected_keys.append(sample_key)
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"lot": pa.array(selected_keys, pa.int64())})
        )
        return (
            sampled.join(F.broadcast(keys_df), "lot", "left_semi")
            .toArrow()
            .sort_by("lot")
        )


def _drop_near_duplicates(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Drop texts with no words, and near duplicates within each class.

    A text is a near duplicate if most of its eight lowest shingle hashes (a bottom-k sketch) appear in the sketches of
    texts already kept. Without this step, every rare word in a heavily duplicated toxic text would be learned as toxic.
    """
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    seen_hashes = {True: set(), False: set()}
    kept_rows = []
    for chunk in slices(texts):
        words = TokenizedTexts.of(texts[chunk], ALPHANUMERIC_TABLE)
        starts = words.windows(5)
        shingles = np.split(
            hash_windows(words.hashes(), starts, 5),
            np.searchsorted(starts, words.bounds[1:-1]),
        )
        for row, shingle_hashes, word_count in zip(
            range(chunk.start, chunk.stop), shingles, words.counts
        ):
            sketch = set(np.unique(shingle_hashes)[:8].tolist())
            if word_count and 2 * len(sketch & seen_hashes[toxic[row]]) <= len(sketch):
                seen_hashes[toxic[row]] |= sketch
                kept_rows.append(row)
    return texts.take(np.array(kept_rows, int)), toxic[kept_rows]


def _train(
    texts: pa.Array, toxic: np.ndarray, config: ToxicityConfig
) -> tuple[dict, recurrent.Weights]:
    if toxic.all() or not toxic.any():
        return {}, {}
    num_epochs = _select_num_epochs(texts, toxic, config)
    return next(
        itertools.islice(
            _iter_training_epochs(texts, toxic, config), num_epochs - 1, None
        )
    )


def _select_num_epochs(
    texts: pa.Array, toxic: np.ndarray, config: ToxicityConfig
) -> int:
    """Return the epoch count with the best validation loss, or 1 if there are too few documents to hold any out."""
    is_holdout = (
        np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % config.validate_one_in
        == 0
    )
    if not is_holdout.any():
        return 1
    best_epoch = 0
    best_loss = np.inf
    holdout = texts.filter(is_holdout)
    for epoch, model in enumerate(
        _iter_training_epochs(texts.filter(~is_holdout), toxic[~is_holdout], config), 1
    ):
        scores = [
            _scores(holdout[chunk], *model, config.window_words, config.stride)
            for chunk in slices(holdout)
        ]
        loss = -np.mean(
            np.log(
                np.maximum(1 - np.abs(np.concatenate(scores) - toxic[is_holdout]), 1e-9)
            )
        )
        if loss < best_loss - config.tolerance:
            best_epoch, best_loss = epoch, loss
        if epoch - best_epoch >= config.patience:
            return best_epoch


def _iter_training_epochs(
    texts: pa.Array, toxic: np.ndarray, config: ToxicityConfig
) -> Iterator[tuple[dict, recurrent.Weights]]:
    """Train indefinitely, yielding the vocabulary and weights after each epoch."""
    rng = np.random.default_rng(config.seed)
    weights = recurrent.init_weights(
        len(CHANNELS) * config.embedding_size, config.hidden_size, rng
    )
    vocab = {}
    for channel, (hashes, ratios) in select_informative_features(
        texts, toxic, config.max_features
    ).items():
        vocab[channel] = hashes
        # Initialize dedicated embeddings along one direction, scaled by log-count ratio (Wang and Manning, 2012).
        dedicated = np.outer(ratios, np.full(config.embedding_size, 0.05))
        shared = rng.normal(
            0, _SHARED_SPREAD, (NUM_SHARED_EMBEDDINGS, config.embedding_size)
        )
        weights[channel] = np.vstack([dedicated, shared]).astype(np.float32)
    chunks = list(slices(texts))
    window_chunks = [
        Windows.of(texts[chunk], vocab, config.window_words, config.stride)
        for chunk in chunks
    ]
    text_offsets = [chunk.start for chunk in chunks]
    text_indices = np.concatenate(
        [windows.texts + offset for windows, offset in zip(window_chunks, text_offsets)]
    )
    clean_windows = np.flatnonzero(~toxic[text_indices])
    last_windows = np.flatnonzero(np.diff(text_indices, append=len(toxic)))

    lr_scales = {
        name: np.repeat([[1], [_SHARED_RATE]], [len(hashes), NUM_SHARED_EMBEDDINGS], 0)
        for name, hashes in vocab.items()
    }
    optimizer = recurrent.Adam(weights, config.learning_rate, lr_scales)
    window_scores = np.concatenate(
        [_compute_initial_window_scores(windows, weights) for windows in window_chunks]
    )
    while True:
        top_windows = np.lexsort((window_scores, text_indices))[last_windows]
        strata = (top_windows[toxic], top_windows[~toxic], clean_windows)
        # Average the weights over the epoch, which is more stable than the last iterate (Polyak and Juditsky, 1992).
        avg_weights = dict.fromkeys(weights, 0)
        for _ in range(config.steps_per_pass):
            batch = np.concatenate(
                [
                    rng.choice(stratum, config.batch_size // len(strata))
                    for stratum in strata
                ]
            )
            optimizer.step(
                _compute_batch_gradients(
                    Windows.drawn(window_chunks, text_offsets, batch), toxic, weights
                )
            )
            avg_weights = {
                name: acc + weights[name] / config.steps_per_pass
                for name, acc in avg_weights.items()
            }
        window_scores = np.concatenate(
            [_compute_window_logits(windows, avg_weights) for windows in window_chunks]
        )
        yield vocab, avg_weights | {
            "document": _fit_document_weights(
                _build_document_features(text_indices, window_scores), toxic
            )
        }


def _fit_document_weights(doc_features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on the document features, L2-regularized towards max pooling."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ coefficients
        delta = coefficients - _MAX_POOLING_WEIGHTS
        loss = (
            np.sum(np.logaddexp(0, logits) - toxic * logits)
            + _L2_PENALTY / 2 * delta @ delta
        )
        return (
            loss,
            doc_features.T @ (recurrent.sigmoid(logits) - toxic) + _L2_PENALTY * delta,
        )

    return minimize(objective, _MAX_POOLING_WEIGHTS, tolerance=1e-6, max_iter=1000)[0]


def _compute_initial_window_scores(
    windows: Windows, weights: recurrent.Weights
) -> np.ndarray:
    """Score windows from the initial embeddings, so they can be ranked before the network is trained."""
    return _embed(windows.features, weights).sum(axis=1)[windows.words].max(axis=1)


def _compute_batch_gradients(
    batch: Windows, toxic: np.ndarray, weights: recurrent.Weights
) -> recurrent.Weights:
    word_ids = batch.words.T
    features = batch.features
    vectors = _embed(batch.features, weights)
    gradients, d_inputs = recurrent.compute_gradients(
        weights, vectors[word_ids], toxic[batch.texts]
    )
    d_sums = _scatter_add(
        word_ids.ravel(), d_inputs.reshape(word_ids.size, -1).T, len(vectors)
    ) * (1 - vectors**2)
    for channel, d_channel in zip(CHANNELS, np.hsplit(d_sums, len(CHANNELS))):
        d_features = d_channel.T.repeat(
            features[channel].value_lengths().to_numpy(), axis=1
        )
        gradients[channel] = _scatter_add(
            features[channel].values.to_numpy(), d_features, len(weights[channel])
        )
    return gradients


def _scatter_add(
    row_indices: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum vectors by row index into a matrix with ``num_rows`` rows. ``columns`` holds one array per dimension."""
    return np.column_stack(
        [np.bincount(row_indices, column, num_rows) for column in columns]
    )
