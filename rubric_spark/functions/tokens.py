"""Column expressions for truncating, padding and chunking arrays of token ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rubric_spark.config import ChunkConfig, TokenizerConfig

# Spark interprets lambdas and boxes every element, so up to this many chunks are unrolled into compiled expressions.
_MAX_COMPILED_CHUNKS = 4
# Inside a lambda, ``slice`` copies the whole array. Beyond this many chunks, indexing each element is cheaper.
_MAX_SLICED_CHUNKS = 8


def add_special_tokens(ids: Column, config: TokenizerConfig) -> Column:
    """Prepend the BOS token and append the EOS token, each only if configured."""
    bos, eos = (
        [] if token_id is None else [F.lit([token_id])]
        for token_id in (config.bos_id, config.eos_id)
    )
    return F.concat(*bos, ids, *eos)


def truncate(ids: Column, length: Column, max_length: int) -> Column:
    """Return the first ``length`` ids, truncated to ``max_length`` while preserving the final (EOS) token."""
    truncated = F.concat(F.slice(ids, 1, max_length - 1), F.slice(ids, length, 1))
    return F.when(length > max_length, truncated).otherwise(F.slice(ids, 1, length))


def pad(values: Column, length: Column | int, pad_value: int) -> Column:
    """Right-pad an array to ``length`` elements. Longer arrays are unchanged."""
    return F.concat(
        values, F.array_repeat(F.lit(pad_value), F.lit(length) - F.size(values))
    )


def chunk_count(length: Column, config: ChunkConfig) -> Column:
    """Return the number of chunks. One starts at every stride within the sequence, until a chunk reaches the end."""
    num_starts = F.ceil(length / config.stride)
    num_to_reach_end = (
        F.ceil(F.greatest(length - config.chunk_size, F.lit(0)) / config.stride) + 1
    )
    return F.least(num_starts, num_to_reach_end)


def chunk_offsets(length: Column, config: ChunkConfig) -> Column:
    """Return the zero-based start offset of each chunk, or an empty array for an empty sequence."""
    last_offset = ((chunk_count(length, config) - 1) * config.stride).cast("int")
    return F.when(
        length > 0, F.sequence(F.lit(0), last_offset, F.lit(config.stride))
    ).otherwise(F.array())


def chunk_at(
    values: Column, offset: Column, config: ChunkConfig, pad_value: int
) -> Column:
    """Return the chunk starting at ``offset``, padded to full size if ``config.pad_to_chunk`` is set."""
    return _pad_chunk(
        F.slice(values, offset + 1, config.chunk_size),
        F.size(values) - offset,
        config,
        pad_value,
    )


def chunks(values: Column, config: ChunkConfig, pad_value: int) -> Column:
    """Split a sequence into an array of chunks, in time linear in their total size."""
    length = F.size(values)
    count = chunk_count(length, config).cast("int")
    offsets = chunk_offsets(length, config)

    def gather_chunk(offset: Column) -> Column:
        indices = F.sequence(offset, F.least(offset + config.chunk_size, length) - 1)
        return _pad_chunk(
            F.transform(indices, lambda index: values[index]),
            length - offset,
            config,
            pad_value,
        )

    def get_nth_chunk(n: int) -> Column:
        return F.when(
            count > n, chunk_at(values, F.lit(n) * config.stride, config, pad_value)
        ).otherwise(F.array())

    compiled = F.slice(
        F.array(*map(get_nth_chunk, range(_MAX_COMPILED_CHUNKS))), 1, count
    )
    sliced = F.transform(
        offsets, lambda offset: chunk_at(values, offset, config, pad_value)
    )
    return (
        F.when((length > 0) & (count <= _MAX_COMPILED_CHUNKS), compiled)
        .when(length <= _MAX_SLICED_CHUNKS * config.chunk_size, sliced)
        .otherwise(F.transform(offsets, gather_chunk))
    )


def _pad_chunk(
    chunk: Column, remaining: Column, config: ChunkConfig, pad_value: int
) -> Column:
    """Pad a chunk that starts ``remaining`` elements before the end of its sequence.

    Takes ``remaining`` because calling ``size`` on the chunk would evaluate the chunk expression twice.
    """
    return (
        F.concat(chunk, F.array_repeat(F.lit(pad_value), config.chunk_size - remaining))
        if config.pad_to_chunk
        else chunk
    )
