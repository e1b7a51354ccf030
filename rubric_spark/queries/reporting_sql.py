"""DuckDB statements for :mod:`rubric_spark.queries.reporting`."""

from rubric_spark.queries.sql_parts import (
    FLAG_COUNTS,
    DEDUPED_RESPONSES,
    with_quality_flags,
    has_repeated_char_run,
    length_bin,
    split_by_time,
    top_three,
    with_model_text,
)

RUN_REPORT = f"""
SELECT (SELECT count(*) FROM responses) AS raw_rows, count(*) AS kept_rows,
    (SELECT count(*) FROM responses) - count(*) AS duplicates_removed,
    avg(needs_review::INTEGER) AS needs_review_rate, avg((raw_text <> response_text_norm)::INTEGER) AS norm_changed_rate
FROM {with_model_text(with_quality_flags(DEDUPED_RESPONSES))}"""

DATASET_SUMMARY = f"""
WITH staged AS (
    SELECT 'raw' AS stage, prompt_id, human_score, NULL::BOOLEAN AS needs_review FROM responses
    UNION ALL
    SELECT unnest(['after_qc', split]), prompt_id, human_score, needs_review FROM {with_quality_flags(split_by_time(DEDUPED_RESPONSES))}
)
SELECT stage, coalesce(n, 0) AS n_rows, rate AS needs_review_rate,
    coalesce(prompts.top, '') AS top_prompts, coalesce(scores.top, '') AS top_scores
FROM (SELECT unnest(['raw', 'after_qc', 'train', 'val', 'test']) AS stage)
LEFT JOIN (SELECT stage, count(*) AS n, avg(needs_review::INTEGER) AS rate FROM staged GROUP BY stage) USING (stage)
LEFT JOIN {top_three("staged", "stage", "prompt_id")} prompts USING (stage)
LEFT JOIN {top_three("staged", "stage", "human_score")} scores USING (stage)"""

TOP_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST))::INTEGER AS rank_no,
    {column}::VARCHAR AS value_text, count(*) AS n
FROM responses GROUP BY {column} QUALIFY rank_no <= 3"""
    for column in ("response_id", "prompt_id", "student_id", "human_score")
)

PREVIEW_ROWS = f"""
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY created_ts NULLS LAST, ingest_seq))::INTEGER AS row_no,
    ingest_seq, response_id, prompt_id, human_score, needs_review, model_text
FROM {with_model_text(with_quality_flags(split_by_time(DEDUPED_RESPONSES)))} QUALIFY row_no <= 5"""

QC_RATES_BY_PROMPT = f"""
SELECT prompt_id, {FLAG_COUNTS}, avg(word_count) AS mean_words FROM {with_quality_flags(DEDUPED_RESPONSES)} GROUP BY prompt_id"""

QC_THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT setting, unnest(thresholds) AS threshold
    FROM (VALUES ('min_words', [3, 5, 10]), ('max_chars_outlier', [1000, 1500, 3000]),
        ('punct_percent', [40, 60, 80]), ('repeated_char_run', [10, 20, 40])) AS settings(setting, thresholds)
)
SELECT setting, threshold, count(*) FILTER (marked) AS n_flagged, count(*) FILTER (marked OR other) AS n_needs_review
FROM (
    SELECT setting, threshold,
        CASE setting
            WHEN 'min_words' THEN word_count BETWEEN 1 AND threshold - 1
            WHEN 'max_chars_outlier' THEN char_count > threshold
            WHEN 'punct_percent' THEN punct_ratio >= threshold / 100
            ELSE {has_repeated_char_run("threshold")} END AS marked,
        flag_missing_required OR flag_blank OR flag_non_printable
            OR (flag_too_short AND setting <> 'min_words')
            OR (flag_outlier_length AND setting <> 'max_chars_outlier')
            OR (flag_mostly_punct AND setting <> 'punct_percent')
            OR (flag_repeated_char_run AND setting <> 'repeated_char_run') AS other
    FROM trials LEFT JOIN {with_quality_flags(DEDUPED_RESPONSES)} ON true
)
GROUP BY setting, threshold"""

LENGTH_BINS = f"""
SELECT ingest_seq, length(response_text_norm) AS text_length, {length_bin("text_length")} AS len_bin
FROM {with_model_text("responses")}"""

LENGTH_BIN_PROFILE = f"""
SELECT len_bin, human_score, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY len_bin) AS share_of_bin,
    avg(length(response_text_norm)) AS mean_length, count(*) FILTER (needs_review) AS n_needs_review
FROM (SELECT *, {length_bin("length(response_text_norm)")} AS len_bin FROM {with_model_text(with_quality_flags(DEDUPED_RESPONSES))})
GROUP BY len_bin, human_score"""
