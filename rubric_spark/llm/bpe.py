"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

Each task deduplicates the words in a slice of the corpus and stores their concatenated bytes as linked lists. An
inverted index maps each token pair to its positions. Merges are then applied in rank order: each one rewrites its
pair's positions across all words at once, and indexes only the new pairs formed with the two neighbouring tokens.
The merge cost of a word is therefore independent of its frequency, and no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import files
from rubric_spark.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    sanitize_text_column,
    text_udf,
    utf8_bytes,
)
from rubric_spark.operators.columns import named, require_columns

# Pre-tokenization pattern for byte-level vocabularies. Merges never cross the word boundaries it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 << 20
# Bytes of text encoded per merge pass. Larger values are faster, but memory use is about 40 times this size.
SHARE_BYTES = 4 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` indexed by id, sorted merge ``pairs``, and the ``merged`` token id for each pair."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a file of ``<base64 token> <rank>`` lines. Defaults to the English vocabulary in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a rank file, or set TOKENIZER_DIR")
        path = (
            path
            or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        )
        if files.get_file_size(spark, path) > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        lines = [
            line.split()
            for line in files.read_bytes(spark, path).splitlines()
            if line.strip()
        ]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls.of(
            [
                tokens_by_rank.get(rank)
                for rank in range(max(tokens_by_rank, default=-1) + 1)
            ]
        )

    @classmethod
    def of(cls, tokens: Sequence[bytes | None]) -> Vocabulary:
        """Recover the merges from tokens in rank order. Raises ``ValueError`` if they are not valid byte-level BPE."""
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = sorted(
            (_find_last_merge(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T.copy()
        return cls(
            pa.array(tokens, pa.binary()),
            np.array(byte_ids, np.int32),
            pairs,
            merged.astype(np.int32),
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, which is also the merge rank, or -1 if the pair has no merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], _NONE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
    share_bytes: int = SHARE_BYTES,
) -> DataFrame:
    """Add a column of token ids for each text, without special tokens. Null or empty text yields an empty array.

    If ``decoded_col`` is set, the ids are also decoded in the same pass so the round trip can be verified. When
    identical pairs overlap, the leftmost is merged first.

    Text is never truncated, duplicate rows get identical results, and empty input produces empty output. Existing
    columns with the same name as an output column are overwritten.
    """
    bc_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _encode(texts, Vocabulary(**bc_vocabulary.value))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts)
        return to_struct_array(
            ids=ids, decoded=_decode(ids, bc_vocabulary.value["tokens"])
        )

    text = sanitize_text_column(docs, text_col)
    if decoded_col is None:
        return docs.withColumn(
            ids_col, text_udf(encode_texts, _TOKEN_IDS_TYPE, share_bytes)(text)
        )
    result = text_udf(
        encode_and_decode,
        pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()}),
        share_bytes,
    )(text)
    return docs.withColumns({ids_col: result["ids"], decoded_col: result["decoded"]})


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    out_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes, which is null if the id array is null or contains a null or unknown id.

    The result is binary because a truncated array may end in the middle of a multi-byte character.
    """
    require_columns(df, ids_col)
    bc_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode(ids, bc_tokens.value)

    return df.withColumn(out_col, decode_ids(named(ids_col)))


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> int:
    """Apply all lower-ranked merges to the token's bytes and return the remaining pair, packed into one integer."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(parts[i] + parts[i + 1], token_rank), i)
            for i in range(len(parts) - 1)
        )
        if rank >= token_rank:
            raise ValueError(f"Token {token_rank} is not a merge of two earlier tokens")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]] << 32 | ranks[parts[1]]


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    # A word never spans a visible character and the space after it. Splitting there first is cheap, and means the
    # regex only has to run on the distinct segments.
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    matches = map(
        regex.compile(SPLIT_PATTERN).findall,
        segments.dictionary.cast(pa.string()).to_numpy(False),
    )
    segment_words = pa.array(
        matches, pa.list_(pa.string()), size=len(segments.dictionary)
    )
    words = segment_words.values.dictionary_encode()

    ids = _apply_merges(words.dictionary, vocabulary)
    ids = _concat_lists(ids.take(words.indices), segment_words.offsets.to_numpy())
    return _concat_lists(
        ids.take(segments.indices), np.searchsorted(boundaries, offsets)
    )


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return to_list_array(lists.offsets.to_numpy()[group_offsets], lists.values)


class _PairIndex:
    """Inverted index from merge rank to the positions of that pair, popped in rank order.

    Uses lazy deletion: a position stays indexed when its pair changes, and ``rank_at`` identifies stale entries.
    """

    def __init__(self, size: int) -> None:
        self.rank_at = np.full(size, _NONE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        mergeable = ranks != _NONE
        entries = ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(entries)]
        ):
            if rank not in self.positions:
                heapq.heappush(self.waiting, rank)
            self.positions.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.waiting)
        positions = np.concatenate(self.positions.pop(rank), dtype=np.intp)
        positions = positions[self.rank_at[positions] == rank]
        positions.sort()
        return rank, positions


def _apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word. While merging, each token is stored at the position of its first byte."""
    data, offsets = utf8_bytes(words)
    # Every word ends at a shared sentinel position, whose token never merges.
    sentinel = len(data)
    tokens = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets] = next_pos[sentinel] = sentinel

    index = _PairIndex(sentinel + 1)
    byte_merges = vocabulary.merge_of(
        vocabulary.byte_ids[:, None], vocabulary.byte_ids[None, :]
    )
    pair_starts = np.flatnonzero(next_pos != sentinel).astype(np.int32)
    index.file(pair_starts, byte_merges[data[pair_starts], data[pair_starts + 1]])
    while index.waiting:
        rank, left = index.pop()
        if not len(left):
            continue
        if tokens[left[0]] == tokens[next_pos[left[0]]]:
            left = _drop_overlapping_pairs(left, next_pos[left])
        right = next_pos[left]
        following = next_pos[right]
        tokens[left] = rank
        tokens[right] = index.rank_at[right] = _NONE
        next_pos[left] = following
        prev_pos[following] = left
        preceding = prev_pos[left]
        affected = np.concatenate([preceding[tokens[preceding] != rank], left])
        index.file(
            affected, vocabulary.merge_of(tokens[affected], tokens[next_pos[affected]])
        )
    token_positions = np.flatnonzero(tokens != _NONE)
    return to_list_array(
        np.searchsorted(token_positions, offsets), tokens[token_positions]
    )


def _drop_overlapping_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs in a run of identical tokens by keeping every other pair, starting from the left."""
    indices = np.arange(len(left))
    is_run_start = np.append(True, left[1:] != right[:-1])
    return left[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
    )
    token_bytes = tokens.take(pc.if_else(in_vocabulary, flat_ids, None))
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    return pc.if_else(
        ids.is_valid(),
        pc.binary_join(to_list_array(sizes_to_offsets(sizes), token_bytes), b""),
        None,
    )
