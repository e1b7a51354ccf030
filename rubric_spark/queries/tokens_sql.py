"""DuckDB statements for :mod:`rubric_spark.queries.tokens`."""

from rubric_spark.queries.sql_parts import VALID_CHUNKS, argmax, aggregate_logits

TRUNCATE_TOKENS = """
SELECT sequence_id,
    CASE WHEN len(ids) > 256 THEN ids[:255] || [ids[-1]] ELSE ids END AS tok_input_ids,
    list_resize([]::INTEGER[], least(len(ids), 256), 1) AS tok_attention_mask,
    greatest(len(ids) - 256, 0) AS tokens_dropped
FROM (
    SELECT sequence_id, list_where(tok_input_ids, tok_attention_mask::BOOLEAN[]) AS ids FROM token_sequences
)"""


def _pad_sql(relation: str, length: str) -> str:
    return f"""
SELECT sequence_id, list_resize(tok_input_ids, width, 1) AS tok_input_ids,
    list_resize(tok_attention_mask, width, 0) AS tok_attention_mask, width - len(tok_input_ids) AS pad_added
FROM (SELECT *, greatest(len(tok_input_ids), {length}) AS width FROM {relation})"""


PAD_MAX_LENGTH = _pad_sql("token_sequences", "256")

PAD_LONGEST = _pad_sql(f"({TRUNCATE_TOKENS})", "max(len(tok_input_ids)) OVER ()")

CHUNK_TOKENS = """
SELECT sequence_id, (start // 128)::INTEGER AS chunk_index, start::INTEGER AS start_offset,
    tok_input_ids[start + 1:start + 256] AS input_ids, tok_attention_mask[start + 1:start + 256] AS attention_mask
FROM (SELECT *, unnest(range(0, len(tok_input_ids), 128)) AS start FROM token_sequences)
WHERE start = 0 OR start - 128 + 256 < len(tok_input_ids)"""

PAD_CHUNKS = f"""
SELECT * REPLACE (list_resize(input_ids, 256, 1) AS input_ids, list_resize(attention_mask, 256, 0) AS attention_mask)
FROM ({CHUNK_TOKENS})"""

ADD_TOKEN_CHUNKS = """
SELECT sequence_id,
    list_transform(starts, lambda s: list_resize(tok_input_ids[s + 1:s + 256], 256, 1)) AS tok_input_ids_chunks,
    list_transform(starts, lambda s: list_resize(tok_attention_mask[s + 1:s + 256], 256, 0))
        AS tok_attention_mask_chunks,
    len(starts) AS num_chunks
FROM (SELECT *, range(0, len(tok_input_ids), 256) AS starts FROM token_sequences)"""

POOL_CHUNK_SCORES = """
SELECT response_id, count(score) AS n_chunks, avg(score) AS mean_score, max(score) AS max_score
FROM (SELECT DISTINCT response_id FROM responses WHERE response_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT response_id, chunk_index, score FROM chunk_scores) USING (response_id)
GROUP BY response_id"""

POOL_CHUNK_LOGITS = f"""
SELECT *, {argmax("mean_logits")} AS y_pred_mean, {argmax("max_logits")} AS y_pred_max
FROM (
    SELECT response_id, count(*) AS n_chunks, {aggregate_logits("avg")} AS mean_logits, {aggregate_logits("max")} AS max_logits
    FROM {VALID_CHUNKS} GROUP BY response_id
)"""
