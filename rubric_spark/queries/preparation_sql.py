"""DuckDB statements for :mod:`rubric_spark.queries.preparation`."""

from rubric_spark.queries.sql_parts import (
    DELIVERIES,
    FLAGS,
    DEDUPED_RESPONSES,
    first_rows,
    with_quality_flags,
    key_assignment,
    split_by_time,
    top_three,
    with_model_text,
)

SPLIT_COMPOSITION = f"""
WITH prepared AS (
    SELECT prompt_id, human_score, coalesce(split, 'unassigned') AS split
    FROM {DEDUPED_RESPONSES} LEFT JOIN {key_assignment(DEDUPED_RESPONSES, "prompt_id")} USING (prompt_id)
)
SELECT prompt_id, split, n, n / sum(n) OVER (PARTITION BY split) AS share_of_split,
    (row_number() OVER (PARTITION BY split ORDER BY n DESC, prompt_id NULLS LAST))::INTEGER AS rank_no,
    prompts.top AS split_top_prompts, scores.top AS split_top_scores
FROM (SELECT prompt_id, split, count(*) AS n FROM prepared GROUP BY prompt_id, split)
JOIN {top_three("prepared", "split", "prompt_id")} prompts USING (split)
JOIN {top_three("prepared", "split", "human_score")} scores USING (split)"""

DEDUPE_KEEP_FIRST = f"SELECT * FROM {DEDUPED_RESPONSES}"

DEDUPE_REJECTED = "SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY ingest_seq) > 1"

DUPLICATE_CONFLICTS = f"""
WITH numbered AS (
    SELECT *, min(ingest_seq) OVER (PARTITION BY response_id) AS kept_seq FROM {with_model_text("responses")}
)
SELECT *, n_other_text + n_other_score + n_other_prompt + n_other_student > 0 AS has_conflict
FROM (
    SELECT kept.kept_seq, kept.response_id, count(*) AS n_removed,
        count(*) FILTER (later.response_text_norm <> kept.response_text_norm) AS n_other_text,
        count(*) FILTER (later.human_score IS DISTINCT FROM kept.human_score) AS n_other_score,
        count(*) FILTER (later.prompt_id IS DISTINCT FROM kept.prompt_id) AS n_other_prompt,
        count(*) FILTER (later.student_id IS DISTINCT FROM kept.student_id) AS n_other_student
    FROM numbered later JOIN numbered kept ON later.kept_seq = kept.ingest_seq AND later.ingest_seq > kept.ingest_seq
    GROUP BY ALL
)"""

TEXT_MEASURES = f"SELECT ingest_seq, char_count, word_count, punct_ratio FROM {with_quality_flags('responses')}"

QC_FLAGS = f"SELECT ingest_seq, COLUMNS('^flag_'), needs_review FROM {with_quality_flags('responses')}"

_REASONS = ", ".join(
    f"CASE WHEN flag_{flag} THEN 'flag_{flag}' END"
    for flag in (*FLAGS, "bad_timestamp", "proctor")
)

QC_WITH_CALLER_FLAGS = f"""
SELECT *, len(reasons) > 0 AS needs_review
FROM (
    SELECT ingest_seq, response_id, list_sort(list_filter([{_REASONS}], lambda flag: flag IS NOT NULL)) AS reasons
    FROM (SELECT *, created_ts IS NULL AS flag_bad_timestamp FROM {with_quality_flags("new_responses")})
)"""

NORMALIZE_TEXT = f"""
SELECT ingest_seq, response_text AS response_text_raw, response_text_norm FROM {with_model_text("responses")}"""

PROMPT_CONCAT = (
    f"SELECT ingest_seq, prompt_context, model_text FROM {with_model_text('responses')}"
)

PROMPT_TEMPLATE = f"""
SELECT ingest_seq, 'PROMPT: ' || prompt_context || chr(10) || 'RESPONSE: ' || response_text_norm AS model_text
FROM {with_model_text("responses")}"""

PROMPT_ID_PREFIX = f"""
SELECT ingest_seq, '[PROMPT_ID=' || coalesce(prompt_id, 'None') || '] ' || response_text_norm AS model_text
FROM {with_model_text("responses")}"""

RECONCILE_PREPARED_RUN = f"""
SELECT destination, count(*) AS n_rows, (SELECT count(*) FROM responses) AS rows_read,
    count(*) / (SELECT count(*) FROM responses) AS share
FROM (
    SELECT CASE WHEN ingest_seq IN (SELECT ingest_seq FROM {DEDUPED_RESPONSES}) THEN coalesce(split, 'unassigned')
        ELSE 'duplicates' END AS destination
    FROM responses LEFT JOIN {key_assignment(DEDUPED_RESPONSES, "prompt_id")} USING (prompt_id)
)
GROUP BY destination"""

_COMPARED_COLUMNS = "created_ts human_score model_text needs_review prompt_id response_text split student_id".split()
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)
_LATEST_DELIVERY_FIRST = "-delivery_no, ingest_seq"

COMPARE_PREPARED_RUNS = f"""
WITH a AS {with_model_text(with_quality_flags(split_by_time(DEDUPED_RESPONSES)))},
b AS (
    SELECT * REPLACE (needs_review OR coalesce(flag_proctor, false) AS needs_review)
    FROM {with_model_text(with_quality_flags(split_by_time(first_rows(DELIVERIES, _LATEST_DELIVERY_FIRST), _LATEST_DELIVERY_FIRST)))}
)
SELECT coalesce(a.response_id, b.response_id) AS response_id,
    CASE WHEN a.split IS NULL THEN 'added' WHEN b.split IS NULL THEN 'removed' ELSE 'changed' END AS change,
    [name FOR name IN [{_CHANGED_COLUMNS}] IF name IS NOT NULL AND change = 'changed'] AS changed_columns,
    a.split AS old_split, b.split AS new_split
FROM a FULL JOIN b ON a.response_id IS NOT DISTINCT FROM b.response_id
WHERE change <> 'changed' OR len(changed_columns) > 0"""
