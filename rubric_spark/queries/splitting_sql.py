"""DuckDB statements for :mod:`rubric_spark.queries.splitting`."""

from rubric_spark.queries.sql_parts import (
    DEDUPED_RESPONSES,
    key_assignment,
    split_by_time,
)

SPLIT_BY_PROMPT = f"""
SELECT ingest_seq, prompt_id, coalesce(split, 'unassigned') AS split
FROM responses LEFT JOIN {key_assignment("responses", "prompt_id")} USING (prompt_id)"""

SPLIT_BY_GROUP = f"""
SELECT ingest_seq, student_id, coalesce(split, 'unassigned') AS split
FROM responses LEFT JOIN {key_assignment("responses", "student_id")} USING (student_id)"""


def _first_fit(keys: str) -> str:
    """Build a subquery that selects keys by greedy first fit, keeping their total row count within ``target``."""
    return f"""(
    SELECT unnest(list_reduce(
        list({{'taken': [key], 'size': size}} ORDER BY lot),
        lambda part, next: CASE WHEN part.size + next.size > any_value(target) THEN part
            ELSE {{'taken': part.taken || next.taken, 'size': part.size + next.size}} END,
        {{'taken': []::VARCHAR[], 'size': 0::BIGINT}}).taken) AS key
    FROM {keys}
)"""


def _balanced_split_sql(column: str) -> str:
    return f"""
WITH keys AS (
    SELECT {column} AS key, md5('42:' || key) AS lot, count(*) AS size,
        round_even(sum(count(*)) OVER () * 0.15::DOUBLE, 0) AS target
    FROM responses WHERE key IS NOT NULL GROUP BY key
),
test AS {_first_fit("keys")},
val AS {_first_fit("keys ANTI JOIN test USING (key)")},
filled AS (SELECT key, 'test' AS split FROM test UNION ALL SELECT key, 'val' FROM val),
empty AS (SELECT list(split ORDER BY split) FROM unnest(['test', 'val']) names(split) ANTI JOIN filled USING (split)),
assignment AS (
    FROM filled UNION ALL
    SELECT key, coalesce((FROM empty)[row_number() OVER (ORDER BY size, lot)], 'train')
    FROM keys ANTI JOIN filled USING (key)
)
SELECT ingest_seq, {column}, coalesce(split, 'unassigned') AS split
FROM responses LEFT JOIN assignment ON key = {column}"""


SPLIT_BALANCED_BY_ROWS = _balanced_split_sql("prompt_id")

SPLIT_STUDENTS_BY_ROWS = _balanced_split_sql("student_id")

SPLIT_BY_TIME = (
    f"SELECT ingest_seq, created_ts, split FROM {split_by_time('responses')}"
)

_NEW_STUDENTS = (
    "(SELECT student_id FROM new_responses EXCEPT SELECT student_id FROM responses)"
)

EXTEND_SPLIT_ASSIGNMENT = f"""
SELECT student_id, false AS is_new, split AS first_split, split FROM {key_assignment("responses", "student_id")}
UNION ALL
SELECT student_id, true, NULL, split FROM {key_assignment(_NEW_STUDENTS, "student_id")}"""


def _leakage_sql(key: str, split: str) -> str:
    return f"""
SELECT '{key}' AS key_column, '{split}' AS split, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,
    count(DISTINCT {key}) FILTER (leaked) AS leaked_keys, count(*) FILTER (leaked) AS leaked_rows,
    avg(leaked::INTEGER) AS leaked_row_share
FROM (
    SELECT {key}, {key} IN (SELECT {key} FROM rows_split WHERE split = 'train' AND {key} IS NOT NULL) AS leaked
    FROM rows_split WHERE split = '{split}' AND {key} IS NOT NULL
)"""


SPLIT_LEAKAGE_AUDIT = (
    f"WITH rows_split AS {split_by_time(DEDUPED_RESPONSES)}"
    + " UNION ALL ".join(
        _leakage_sql(key, split)
        for key in ("prompt_id", "student_id")
        for split in ("val", "test")
    )
)
