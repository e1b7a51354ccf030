"""DuckDB statements for :mod:`rubric_spark.queries.metrics`."""

from rubric_spark.queries.sql_parts import (
    CURRENT_PREDICTIONS,
    FLAGS,
    DEDUPED_RESPONSES,
    LABELED_PREDICTIONS,
    VALID_CHUNKS,
    agreement,
    argmax,
    with_quality_flags,
    length_bin,
    aggregate_logits,
    slice_report,
    split_by_time,
    with_model_text,
)

AGREEMENT_METRICS = f"""
SELECT model_name, coalesce(n, 0) AS n, logged - coalesce(n, 0) AS n_skipped,
    strict_acc, adjacent_acc, weighted_kappa, linear_kappa, unweighted_kappa
FROM (SELECT model_name, count(*) AS logged FROM predictions GROUP BY model_name)
LEFT JOIN {agreement(LABELED_PREDICTIONS, "model_name")} USING (model_name)"""

CONFUSION_COUNTS = f"""
SELECT *, n / sum(n) OVER (PARTITION BY model_name, y_true) AS share_of_true,
    n / sum(n) OVER (PARTITION BY model_name, y_pred) AS share_of_pred
FROM (SELECT model_name, y_true, y_pred, count(*) AS n FROM {LABELED_PREDICTIONS} GROUP BY ALL)"""

_ARGMAX_PREDICTIONS = (
    f"(SELECT DISTINCT *, {argmax('logits')} AS y_pred FROM eval_logits)"
)

ARGMAX_PREDICTION = f"""
SELECT run_id, epoch, response_id, y_pred,
    CASE WHEN y_pred IS NOT NULL AND isfinite(list_max(logits)) AND isfinite(list_min(logits))
        THEN 1 / list_sum(list_transform(logits, lambda logit: exp(logit - list_max(logits)))) END AS confidence
FROM {_ARGMAX_PREDICTIONS}"""

METRICS_FROM_LOGITS = f"""
SELECT run_id, epoch, n, strict_acc AS accuracy, adjacent_acc, weighted_kappa,
    row_number() OVER (PARTITION BY run_id ORDER BY round(weighted_kappa, 9) DESC NULLS LAST, epoch) = 1 AS is_best
FROM {agreement(f"(SELECT * FROM {_ARGMAX_PREDICTIONS} WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)", "run_id, epoch")}"""

EVALUATE_TEST_SPLIT = slice_report(
    f"""(
    SELECT model_name, human_score AS y_true, y_pred, unnest(['prompt_id', 'len_bin']) AS slice_name,
        unnest([prompt_id, {length_bin("length(response_text_norm)")}]) AS slice_value
    FROM {with_model_text(split_by_time(DEDUPED_RESPONSES))} JOIN {CURRENT_PREDICTIONS} USING (response_id)
    WHERE split = 'test' AND human_score IS NOT NULL
)""",
    "model_name, slice_name, slice_value",
)

EVALUATE_BY_PROMPT = slice_report(LABELED_PREDICTIONS, "model_name, prompt_id")

EVALUATE_BY_STUDENT_GROUP = slice_report(
    f"""(
    SELECT model_name, y_true, y_pred, unnest(['language_group', 'grade_level', 'school_id']) AS slice_name,
        unnest([language_group, grade_level::VARCHAR, school_id]) AS slice_value
    FROM {LABELED_PREDICTIONS} LEFT JOIN (SELECT DISTINCT * FROM students) USING (student_id)
)""",
    "model_name, slice_name, slice_value",
    "mean_error",
)

_SET_FLAGS = ", ".join(
    f"CASE WHEN flag_{flag} THEN 'flag_{flag}' END" for flag in FLAGS
)

EVALUATE_BY_QUALITY_FLAG = slice_report(
    f"""(
    SELECT * FROM (
        SELECT model_name, y_true, y_pred,
            unnest([{_SET_FLAGS}, CASE WHEN NOT needs_review THEN 'none' END]) AS flag_name
        FROM {LABELED_PREDICTIONS} JOIN {with_quality_flags(DEDUPED_RESPONSES)} USING (response_id)
    )
    WHERE flag_name IS NOT NULL
)""",
    "model_name, flag_name",
)

EVALUATE_POOLING_METHODS = slice_report(
    f"""(
    SELECT method, multi_chunk, human_score AS y_true, {argmax("pooled")} AS y_pred
    FROM (
        SELECT response_id, count(*) > 1 AS multi_chunk, unnest(['mean', 'max', 'first']) AS method,
            unnest([{aggregate_logits("avg")}, {aggregate_logits("max")}, arg_min(logits, chunk_index)]) AS pooled
        FROM {VALID_CHUNKS} GROUP BY response_id
    )
    JOIN {DEDUPED_RESPONSES} USING (response_id) WHERE human_score IS NOT NULL
)""",
    "method, multi_chunk",
)

_MODELS = "model_a, model_b"

COMPARE_MODELS = f"""
WITH shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, human_score AS y_true,
        a.y_pred AS pred_a, b.y_pred AS pred_b
    FROM {DEDUPED_RESPONSES} JOIN {CURRENT_PREDICTIONS} a USING (response_id) JOIN {CURRENT_PREDICTIONS} b USING (response_id)
    WHERE a.model_name < b.model_name AND human_score IS NOT NULL
)
SELECT tally.*, a.weighted_kappa AS kappa_a, b.weighted_kappa AS kappa_b
FROM (
    SELECT {_MODELS}, count(*) AS n, count(*) FILTER (pred_a = pred_b) AS n_same,
        count(*) FILTER (pred_a = y_true AND pred_b <> y_true) AS only_a_right,
        count(*) FILTER (pred_b = y_true AND pred_a <> y_true) AS only_b_right
    FROM shared GROUP BY ALL
) tally
JOIN {agreement("(SELECT *, pred_a AS y_pred FROM shared)", _MODELS)} a USING ({_MODELS})
JOIN {agreement("(SELECT *, pred_b AS y_pred FROM shared)", _MODELS)} b USING ({_MODELS})"""

CONFIDENCE_REVIEW_TRADEOFF = f"""
WITH sorted_out AS (
    SELECT *, coalesce(confidence >= threshold_pct / 100 AND NOT isnan(confidence), false) AS accepted
    FROM (SELECT *, unnest(range(0, 101, 5))::INTEGER AS threshold_pct FROM {LABELED_PREDICTIONS})
)
SELECT model_name, threshold_pct, review_share, coalesce(n, 0) AS n, strict_acc, adjacent_acc, weighted_kappa
FROM (SELECT model_name, threshold_pct, avg((NOT accepted)::INTEGER) AS review_share FROM sorted_out GROUP BY ALL)
LEFT JOIN {agreement("(SELECT * FROM sorted_out WHERE accepted)", "model_name, threshold_pct")}
    USING (model_name, threshold_pct)"""

REVIEW_QUEUE = f"""
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY
        needs_review DESC, if(isnan(confidence), NULL, confidence) NULLS FIRST, ingest_seq))::INTEGER AS rank_no,
    ingest_seq, response_id, needs_review, y_pred, confidence
FROM {with_quality_flags(DEDUPED_RESPONSES)} JOIN {CURRENT_PREDICTIONS} USING (response_id)
QUALIFY rank_no <= 500"""

ERROR_EXAMPLES = f"""
SELECT model_name, errors.prompt_id,
    (row_number() OVER (PARTITION BY model_name, errors.prompt_id ORDER BY gap DESC, prediction_id))::INTEGER
        AS rank_no,
    prediction_id, response_id, y_true, y_pred, gap, response_text
FROM (SELECT *, abs(y_true::BIGINT - y_pred) AS gap FROM predictions WHERE y_true <> y_pred) errors
LEFT JOIN {DEDUPED_RESPONSES} USING (response_id)
QUALIFY rank_no <= 3"""

_SCORED_RESPONSES_CTE = f"""
WITH pooled AS (SELECT response_id, {aggregate_logits("avg")} AS means FROM {VALID_CHUNKS} GROUP BY response_id),
rated AS (
    SELECT *, [odd / list_sum(odds) FOR odd IN odds] AS probabilities, human_score BETWEEN 0 AND 4 AS is_labelled
    FROM (SELECT response_id, [exp(mean - list_max(means)) FOR mean IN means] AS odds FROM pooled)
    JOIN {split_by_time(DEDUPED_RESPONSES)} USING (response_id)
)"""

CONFORMAL_SCORE_SETS = f"""{_SCORED_RESPONSES_CTE},
calibration AS (
    SELECT count(*) AS n_calibration,
        coalesce(list_sort(list(probabilities[human_score + 1]))[(count(*) + 1) // 10], 0) AS threshold
    FROM rated WHERE split = 'val' AND is_labelled
)
SELECT ingest_seq, human_score, n_calibration, threshold,
    [score FOR score IN [0, 1, 2, 3, 4] IF probabilities[score + 1] >= threshold - 1e-9] AS score_set,
    CASE WHEN is_labelled THEN list_contains(score_set, human_score) END AS covered
FROM rated, calibration WHERE split = 'test'"""

CONFORMAL_SETS_BY_SCORE = f"""{_SCORED_RESPONSES_CTE},
per_score AS (
    SELECT score, count(ingest_seq) AS n,
        coalesce(list_sort(list(probabilities[score + 1]))[(count(ingest_seq) + 1) // 10], 0) AS own
    FROM range(5) scores(score) LEFT JOIN (FROM rated WHERE split = 'val') ON human_score = score GROUP BY score
),
calibration AS (SELECT list(n ORDER BY score) AS n_calibration, list(own ORDER BY score) AS threshold FROM per_score)
SELECT ingest_seq, human_score, n_calibration, threshold,
    [score FOR score IN [0, 1, 2, 3, 4] IF probabilities[score + 1] >= threshold[score + 1] - 1e-9] AS score_set,
    CASE WHEN is_labelled THEN list_contains(score_set, human_score) END AS covered
FROM rated, calibration WHERE split = 'test'"""

_SLICE_ATTRIBUTES = (
    "grade_level",
    "language_group",
    "len_bin",
    "needs_review",
    "prompt_id",
)
_SLICE_NAME = ", ".join(
    f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in _SLICE_ATTRIBUTES
)
# One-sided p-value: integrate the standard normal density from z to z + 10 using Simpson's rule.
_UPPER_TAIL = """list_sum([
    exp(-((z + step / 50) ** 2) / 2) * CASE WHEN step % 500 = 0 THEN 1 ELSE 2 + 2 * (step % 2) END
    FOR step IN range(501)]) / 150 / sqrt(2 * pi())"""

_FLAGGED_SLICES_CTE = f"""
WITH described AS (
    SELECT model_name, (y_true <> y_pred)::INTEGER AS error, grade_level, language_group, needs_review, kept.prompt_id,
        {length_bin("length(response_text_norm)")} AS len_bin
    FROM {LABELED_PREDICTIONS} JOIN {with_model_text(with_quality_flags(DEDUPED_RESPONSES))} kept USING (response_id)
    LEFT JOIN (SELECT DISTINCT * FROM students) roster ON roster.student_id = kept.student_id
),
slices AS (
    SELECT model_name, concat_ws('+', {_SLICE_NAME}) AS slice_name, {", ".join(_SLICE_ATTRIBUTES)},
        count(*) AS n, sum(error) AS errors
    FROM described GROUP BY model_name, CUBE ({", ".join(_SLICE_ATTRIBUTES)})
),
wholes AS (SELECT model_name, count(*) AS total, sum(error) AS all_errors, avg(error) AS p FROM described GROUP BY ALL),
tested AS (
    SELECT slices.* EXCLUDE (errors), errors / n AS error_rate, (all_errors - errors) / (total - n) AS rest_error_rate,
        coalesce((error_rate - rest_error_rate) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / (total - n))), 0), 0) AS z
    FROM slices JOIN wholes USING (model_name) WHERE n >= 30 AND total - n >= 30
),
placed AS (
    SELECT *, CASE WHEN z > 0 THEN {_UPPER_TAIL} END <= 0.05 * cume_dist() OVER by_z AS passes
    FROM tested WINDOW by_z AS (PARTITION BY model_name ORDER BY z DESC)
),
marked AS (
    SELECT * EXCLUDE (passes), coalesce(bool_or(passes) OVER (PARTITION BY model_name ORDER BY z), false) AS is_weak
    FROM placed
)"""

FIND_WEAK_SLICES = f"{_FLAGGED_SLICES_CTE} FROM marked"

_CONDITIONS = ", ".join(
    f"CASE WHEN contains(slice_name, '{name}') THEN coalesce('{name} = ' || {name}, '{name} is null') END"
    for name in _SLICE_ATTRIBUTES
)

TRACE_WEAK_SLICES = f"""{_FLAGGED_SLICES_CTE},
spelled AS (
    SELECT *, [part FOR part IN [{_CONDITIONS}] IF part IS NOT NULL] AS conditions, round(n * error_rate) AS errors
    FROM marked JOIN wholes USING (model_name)
),
weak AS (SELECT *, min(z) OVER (PARTITION BY model_name) AS bar FROM spelled WHERE is_weak),
nested AS (
    SELECT model_name, own.conditions, other.conditions AS other_conditions, other.z AS other_z, own.bar,
        len(other.conditions) < len(own.conditions) AS is_inside,
        if(is_inside, own.errors, own.errors - other.errors) AS hits, if(is_inside, own.n, own.n - other.n) AS size,
        if(is_inside, other.errors, own.all_errors) - own.errors AS rest_hits,
        if(is_inside, other.n, own.total) - own.n AS rest_size, (hits + rest_hits) / (size + rest_size) AS share
    FROM weak own JOIN weak other USING (model_name)
    WHERE own.conditions <> other.conditions AND (
        list_has_all(own.conditions, other.conditions) AND other.z >= own.z
        OR list_has_all(other.conditions, own.conditions) AND other.z > own.z)
),
echoes AS (
    SELECT model_name, conditions,
        first(other_conditions ORDER BY other_z DESC, len(other_conditions), other_conditions) AS explained_by
    FROM nested
    WHERE rest_size = 0 OR share IN (0, 1)
        OR (hits / size - rest_hits / rest_size) / sqrt(share * (1 - share) * (1 / size + 1 / rest_size)) < bar
    GROUP BY ALL
)
SELECT model_name, conditions, n, error_rate, rest_error_rate, z, is_weak, explained_by,
    is_weak AND explained_by IS NULL AS is_cause
FROM spelled LEFT JOIN echoes USING (model_name, conditions)"""

COMPARABLE_EXAMPLES = f"""
WITH scored AS (FROM {with_model_text(split_by_time(DEDUPED_RESPONSES))} WHERE human_score BETWEEN 0 AND 4),
words AS (
    SELECT ingest_seq, prompt_id, split, human_score, word, count(*) AS times
    FROM (SELECT *, unnest(string_split(response_text_norm, ' ')) AS word FROM scored) WHERE word <> '' GROUP BY ALL
),
weights AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY ingest_seq)) AS unit
    FROM (
        SELECT *, times * (1 + ln((SELECT 1 + count(*) FROM scored WHERE split = 'train')
            / (1 + count(*) FILTER (split = 'train') OVER (PARTITION BY word)))) AS weight
        FROM words
    )
),
nearest AS (
    SELECT asked.ingest_seq, example.ingest_seq AS example_seq, example.human_score AS example_score,
        sum(asked.unit * example.unit) AS similarity,
        row_number() OVER (PARTITION BY asked.ingest_seq ORDER BY round(similarity, 9) DESC, example_seq) AS place
    FROM weights asked JOIN weights example USING (prompt_id, word)
    WHERE asked.split = 'test' AND example.split = 'train'
    GROUP BY asked.ingest_seq, example_seq, example_score QUALIFY place <= 3
)
SELECT model_name, ingest_seq, human_score, y_pred, coalesce(place, 0)::INTEGER AS rank_no,
    example_seq, example_score, similarity
FROM scored JOIN {CURRENT_PREDICTIONS} USING (response_id) LEFT JOIN nearest USING (ingest_seq)
WHERE split = 'test' AND y_pred <> human_score"""
