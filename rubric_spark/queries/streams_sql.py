"""DuckDB statements for the final output of :mod:`rubric_spark.queries.streams`, once all input is processed."""

from rubric_spark.queries.intake_sql import JSON_RECORDS
from rubric_spark.queries.sql_parts import (
    FLAG_COUNTS,
    LABELED_PREDICTIONS,
    with_quality_flags,
    slice_report,
)

STREAM_INGEST_UPLOADS = (
    f"SELECT * EXCLUDE (status) FROM {JSON_RECORDS} WHERE status = 'loaded'"
)

STREAM_DEDUPE_RESPONSES = """
SELECT ingest_seq, response_id, prompt_id, response_text, created_ts, count(*) OVER same_id - 1 AS n_removed
FROM responses WINDOW same_id AS (PARTITION BY response_id)
QUALIFY ingest_seq = min(ingest_seq) OVER same_id"""

STREAM_QUALITY_BY_DAY = f"""
SELECT created_ts::DATE AS created_date, {FLAG_COUNTS} FROM {with_quality_flags("responses")} GROUP BY created_date"""

STREAM_ROLLING_AGREEMENT = slice_report(
    f"(SELECT *, scored_ts::DATE - unnest(range(7))::INTEGER AS period_start FROM {LABELED_PREDICTIONS} WHERE scored_ts IS NOT NULL)",
    "model_name, period_start",
    "mean_error",
)

STREAM_POOL_CHUNK_SCORES = """
SELECT response_id, count(*) AS n_received, count(score) AS n_scored, avg(score) AS mean_score, max(score) AS max_score,
    count(*) FILTER (chunk_index >= 0) <= max(chunk_index) AS has_gap
FROM (SELECT DISTINCT response_id, chunk_index, score FROM chunk_scores) GROUP BY response_id"""

STREAM_MATCH_PREDICTIONS = """
SELECT ingest_seq, prediction_id, r.response_id, human_score, model_name, y_pred
FROM responses r
LEFT JOIN predictions p ON p.response_id = r.response_id AND y_pred IS NOT NULL
    AND scored_ts BETWEEN created_ts AND created_ts + INTERVAL 48 HOURS"""
