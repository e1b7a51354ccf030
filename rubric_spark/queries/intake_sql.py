"""DuckDB statements for :mod:`rubric_spark.queries.intake`."""

from rubric_spark.queries.sql_parts import (
    CURRENT_PREDICTIONS,
    DELIVERIES,
    first_rows,
    with_quality_flags,
    split_by_time,
    with_model_text,
)

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _build_typed_records_sql(records: str, field_template: str) -> str:
    """Build a subquery that extracts typed response columns from ``records``, which must have a ``status`` column.

    ``field_template`` is a SQL expression that returns the field ``{name}`` as a string.
    """

    def extract_field(name: str) -> str:
        return (
            f"CASE WHEN status = 'loaded' THEN {field_template.format(name=name)} END"
        )

    return rf"""(
    SELECT *, CASE WHEN status = 'loaded' THEN created_ts IS NULL END AS flag_bad_timestamp
    FROM (
        SELECT source_file, record_no, received_ts, status,
            {extract_field("response_id")} AS response_id,
            {extract_field("prompt_id")} AS prompt_id,
            {extract_field("prompt_text")} AS prompt_text,
            {extract_field("response_text")} AS response_text,
            TRY_CAST(regexp_extract({extract_field("human_score")}, '^-?\d{{1,9}}$') AS INTEGER) AS human_score,
            {extract_field("student_id")} AS student_id,
            TRY_CAST(regexp_extract({extract_field("created_ts")}, '^\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d$')
                AS TIMESTAMP) AS created_ts
        FROM {records}
    )
)"""


JSON_RECORDS = _build_typed_records_sql(
    """(
    SELECT DISTINCT *, CASE WHEN TRY(json_type(raw_record)) = 'OBJECT' THEN 'loaded' ELSE 'malformed' END AS status
    FROM upload_records WHERE ends_with(source_file, '.jsonl')
)""",
    "json_extract_string(raw_record, '$.{name}')",
)

_CSV_LINES = f"""(
    SELECT DISTINCT *, list_transform(
        regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM upload_records WHERE ends_with(source_file, '.csv')
)"""

_CSV_RECORDS = _build_typed_records_sql(
    f"""(
    SELECT body.*, header.fields AS names, CASE
        WHEN NOT coalesce(list_has_all(header.fields, ['response_id', 'prompt_id', 'response_text']), false)
            THEN 'refused'
        WHEN NOT regexp_full_match(body.raw_record, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN 'malformed'
        WHEN len(body.fields) <> len(header.fields) THEN 'malformed'
        ELSE 'loaded' END AS status
    FROM {_CSV_LINES} body
    LEFT JOIN (SELECT * FROM {_CSV_LINES} WHERE record_no = 1) header ON header.source_file = body.source_file
    WHERE body.record_no <> 1
)""",
    "fields[list_position(names, '{name}')]",
)

_ALL_RECORDS = f"(SELECT * FROM {JSON_RECORDS} UNION ALL SELECT * FROM {_CSV_RECORDS})"

INGEST_JSON_UPLOADS = f"SELECT * EXCLUDE (received_ts) FROM {JSON_RECORDS}"

INGEST_CSV_UPLOADS = f"SELECT * EXCLUDE (received_ts) FROM {_CSV_RECORDS}"

VALIDATE_UPLOAD_SCHEMAS = f"""
WITH names AS (
    SELECT source_file, CASE WHEN record_no = 1 THEN fields END AS names FROM {_CSV_LINES}
    UNION ALL
    SELECT source_file, TRY(json_keys(raw_record))
    FROM (SELECT DISTINCT * FROM upload_records WHERE NOT ends_with(source_file, '.csv'))
)
SELECT source_file, n_records,
    list_filter(['response_id', 'prompt_id', 'response_text'], lambda name: NOT list_contains(found, name))
        AS missing_columns,
    len(missing_columns) = 0 AS is_valid
FROM (SELECT source_file, count(*) AS n_records, flatten(list(coalesce(names, []))) AS found FROM names GROUP BY ALL)"""

INTAKE_REPORT = f"""
SELECT source_file, count(*) AS n_records,
    count(*) FILTER (status = 'loaded') AS n_loaded,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'refused') AS n_refused,
    count(*) FILTER (flag_bad_timestamp) AS n_bad_timestamp,
    count(*) FILTER (status = 'loaded' AND (response_id IS NULL OR prompt_id IS NULL OR response_text IS NULL))
        AS n_missing_required,
    count(*) FILTER (response_id IN (SELECT response_id FROM responses)) AS n_already_known
FROM {_ALL_RECORDS} GROUP BY source_file"""

_LOADED_RECORDS = f"""(
    SELECT *, row_number() OVER (ORDER BY received_ts, source_file, record_no) AS ingest_seq
    FROM {_ALL_RECORDS} WHERE status = 'loaded'
)"""

PREPARE_FROM_UPLOADS = f"""
SELECT source_file, record_no, ingest_seq, response_id, needs_review OR flag_bad_timestamp AS needs_review,
    model_text, split
FROM {with_model_text(with_quality_flags(split_by_time(first_rows(_LOADED_RECORDS))))}"""

MERGE_NEW_RESPONSES = f"""
SELECT delivery, ingest_seq, response_id, prompt_id, human_score, flag_proctor, response_text_norm,
    needs_review OR coalesce(flag_proctor, false) AS needs_review
FROM {with_model_text(with_quality_flags(first_rows(DELIVERIES, "delivery_no, ingest_seq")))}"""

SCREEN_NEW_RESPONSES = f"""
SELECT sent.ingest_seq, sent.response_id,
    CASE WHEN delivery_no = 1 THEN 'resent' WHEN kept.ingest_seq = sent.ingest_seq THEN 'new' ELSE 'repeated' END
        AS outcome,
    CASE WHEN delivery_no = 1 THEN delivery END AS kept_delivery, kept.ingest_seq AS kept_seq
FROM new_responses sent
JOIN {first_rows(DELIVERIES, "delivery_no, ingest_seq")} kept ON kept.response_id IS NOT DISTINCT FROM sent.response_id
"""

UPSERT_PUBLISHED_SCORES = f"SELECT * FROM {CURRENT_PREDICTIONS}"
