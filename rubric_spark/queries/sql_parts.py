"""Shared subqueries for the DuckDB statements. These are reference implementations and are not designed to scale."""

from __future__ import annotations

import unicodedata

WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
CONTROL_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x7F"
FLAGS = (
    "missing_required",
    "blank",
    "too_short",
    "mostly_punct",
    "non_printable",
    "outlier_length",
    "repeated_char_run",
)

# DuckDB supports NFC but not NFKC, so compatibility characters are replaced first. These blocks cover the common ones:
# Latin, punctuation and symbols, the ideographic space, unit signs, ligatures, full-width forms and bold letters.
_COMPATIBILITY_BLOCKS = (
    (0x00A0, 0x017F),
    (0x2000, 0x2473),
    (0x3000, 0x3000),
    (0x3380, 0x33DF),
    (0xFB00, 0xFB06),
    (0xFF01, 0xFF9F),
    (0x1D400, 0x1D433),
)

LABELED_PREDICTIONS = (
    "(SELECT * FROM predictions WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)"
)

CURRENT_PREDICTIONS = """(
    SELECT model_name, response_id, prediction_id, y_pred, confidence, scored_ts
    FROM predictions WHERE response_id IS NOT NULL AND y_pred IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, response_id ORDER BY scored_ts DESC NULLS LAST, prediction_id DESC) = 1
)"""

DELIVERIES = """(
    SELECT 1 AS delivery_no, 'responses' AS delivery, * FROM responses
    UNION ALL BY NAME SELECT 2 AS delivery_no, 'new_responses' AS delivery, * FROM new_responses
)"""

VALID_CHUNKS = """(
    SELECT DISTINCT response_id, chunk_index, logits FROM chunk_scores
    WHERE len(logits) = 5 AND len(list_filter(logits, lambda logit: isfinite(logit))) = 5
)"""

FLAG_COUNTS = ", ".join(
    ["count(*) AS n", *(f"count(*) FILTER (flag_{flag}) AS n_{flag}" for flag in FLAGS)]
    + ["avg(needs_review::INTEGER) AS needs_review_rate"]
)


def first_rows(relation: str, order_by: str = "ingest_seq") -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY {order_by}) = 1)"


DEDUPED_RESPONSES = first_rows("responses")


def with_quality_flags(relation: str) -> str:
    """Build a subquery that adds ``raw_text``, the three text metrics, the seven quality flags and ``needs_review``."""
    return rf"""(
    SELECT *, {" OR ".join(f"flag_{flag}" for flag in FLAGS)} AS needs_review
    FROM (
        SELECT *,
            response_id IS NULL OR prompt_id IS NULL OR response_text IS NULL AS flag_missing_required,
            word_count = 0 AS flag_blank,
            word_count BETWEEN 1 AND 4 AS flag_too_short,
            punct_ratio >= 0.6 AS flag_mostly_punct,
            regexp_matches(raw_text, '[{CONTROL_CHARS}]') AS flag_non_printable,
            char_count > 1500 AS flag_outlier_length,
            {has_repeated_char_run("20")} AS flag_repeated_char_run
        FROM (
            SELECT *,
                length(raw_text) AS char_count,
                len(regexp_extract_all(raw_text, '[^{WHITE_SPACE}]+')) AS word_count,
                len(regexp_extract_all(raw_text, '[^\p{{L}}\p{{N}}_{WHITE_SPACE}]'))
                    / greatest(length(regexp_replace(raw_text, '[{WHITE_SPACE}]', '', 'g')), 1) AS punct_ratio
            FROM (SELECT *, coalesce(response_text, '') AS raw_text FROM {relation})
        )
    )
)"""


def has_repeated_char_run(min_run_length: str) -> str:
    return f"""len(list_filter(list_distinct(string_split(raw_text, '')),
        lambda c: c NOT IN ('', chr(10)) AND contains(raw_text, repeat(c, {min_run_length})))) > 0"""


def with_model_text(relation: str) -> str:
    """Build a subquery that adds ``response_text_norm``, ``prompt_context`` and ``model_text``."""
    return rf"""(
    SELECT *, prompt_context || ' [SEP] ' || response_text_norm AS model_text
    FROM (
        SELECT *,
            coalesce(prompt_text, '[PROMPT_ID=' || coalesce(prompt_id, 'UNKNOWN') || ']') AS prompt_context,
            trim(regexp_replace(
                regexp_replace({_nfkc("coalesce(response_text, '')")}, '[\x{{200B}}-\x{{200D}}\x{{FEFF}}]', '', 'g'),
                '[{CONTROL_CHARS}{WHITE_SPACE}]+', ' ', 'g'), ' ') AS response_text_norm
        FROM {relation}
    )
)"""


def _nfkc(text: str) -> str:
    characters = [
        chr(code_point)
        for start, end in _COMPATIBILITY_BLOCKS
        for code_point in range(start, end + 1)
    ]
    rules = [
        c + unicodedata.normalize("NFKD", c)
        for c in characters
        if not unicodedata.is_normalized("NFKC", c)
    ]
    escaped_rules = "\t".join(rules).replace("'", "''")
    # ``nfc_normalize`` stops at a NUL, so replace it with another control character first.
    return f"""CASE WHEN strlen({text}) = length({text}) THEN {text} ELSE nfc_normalize(list_reduce(
        string_split('{escaped_rules}', chr(9)),
        lambda text, rule: replace(text, rule[1], rule[2:]),
        replace({text}, chr(0), chr(1)))) END"""


def length_bin(length: str) -> str:
    return f"""CASE WHEN {length} <= 50 THEN '[0,50]' WHEN {length} <= 150 THEN '(50,150]'
        WHEN {length} <= 300 THEN '(150,300]' WHEN {length} <= 10000 THEN '(300,10000]' END"""


def split_by_time(relation: str, tiebreaker: str = "ingest_seq") -> str:
    return f"""(
    SELECT * EXCLUDE (from_end, held_out),
        CASE WHEN from_end <= held_out THEN 'test' WHEN from_end <= 2 * held_out THEN 'val' ELSE 'train' END AS split
    FROM (
        SELECT *,
            row_number() OVER (ORDER BY created_ts DESC NULLS FIRST, ({tiebreaker}) DESC) AS from_end,
            round_even(count(*) OVER () * 0.15::DOUBLE, 0) AS held_out
        FROM {relation}
    )
)"""


def key_assignment(relation: str, key: str) -> str:
    """Build a subquery that assigns a ``split`` to each distinct non-null ``key``."""
    return f"""(
    SELECT {key},
        CASE WHEN place <= held_out THEN 'test' WHEN place <= 2 * held_out THEN 'val' ELSE 'train' END AS split
    FROM (
        SELECT {key},
            row_number() OVER (ORDER BY md5('42:' || {key})) AS place,
            greatest(round_even(count(*) OVER () * 0.15::DOUBLE, 0), 1) AS held_out
        FROM (SELECT DISTINCT {key} FROM {relation} WHERE {key} IS NOT NULL)
    )
)"""


def top_three(relation: str, group_by: str, column: str) -> str:
    """Build a subquery that lists each group's three most frequent values and their counts in the string ``top``."""
    return f"""(
    SELECT {group_by},
        string_agg(coalesce(value::VARCHAR, 'None') || ':' || n, '; ' ORDER BY n DESC, value NULLS LAST) AS top
    FROM (
        SELECT {group_by}, {column} AS value, count(*) AS n FROM {relation} GROUP BY {group_by}, value
        QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, value NULLS LAST) <= 3
    )
    GROUP BY {group_by}
)"""


def argmax(values: str) -> str:
    return f"CASE WHEN list_count({values}) = len({values}) THEN list_position({values}, list_max({values})) - 1 END"


def aggregate_logits(agg_func: str) -> str:
    return (
        "[" + ", ".join(f"{agg_func}(logits[{index}])" for index in range(1, 6)) + "]"
    )


def agreement(relation: str, group_by: str) -> str:
    """Build a subquery of ``n`` and all agreement metrics per group. Expects non-null ``y_true`` and ``y_pred``."""
    return f"""(
    WITH grouped AS (SELECT struct_pack({group_by}) AS grp, y_true::BIGINT AS y_true, y_pred::BIGINT AS y_pred FROM {relation}),
    ranks AS (
        SELECT grp, score, row_number() OVER (PARTITION BY grp ORDER BY score) AS place
        FROM (SELECT grp, y_true AS score FROM grouped UNION SELECT grp, y_pred FROM grouped)
    ),
    ranked AS (
        SELECT g.*, t.place AS i, p.place AS j
        FROM grouped g
        JOIN ranks t ON t.grp IS NOT DISTINCT FROM g.grp AND t.score = g.y_true
        JOIN ranks p ON p.grp IS NOT DISTINCT FROM g.grp AND p.score = g.y_pred
    ),
    observed AS (
        SELECT grp, count(*) AS n, avg((i = j)::INTEGER) AS strict_acc,
            avg((abs(y_true - y_pred) <= 1)::INTEGER) AS adjacent_acc, avg(y_pred - y_true) AS mean_error,
            sum((i - j) ** 2) AS squared, sum(abs(i - j)) AS linear, sum((i <> j)::INTEGER) AS unequal
        FROM ranked GROUP BY grp
    ),
    chance AS (
        SELECT t.grp, sum((i - j) ** 2 * t.n * p.n) AS squared, sum(abs(i - j) * t.n * p.n) AS linear,
            sum((i <> j)::INTEGER * t.n * p.n) AS unequal
        FROM (SELECT grp, i, count(*) AS n FROM ranked GROUP BY ALL) t
        JOIN (SELECT grp, j, count(*) AS n FROM ranked GROUP BY ALL) p ON t.grp IS NOT DISTINCT FROM p.grp
        GROUP BY t.grp
    )
    SELECT unnest(o.grp), n, strict_acc, adjacent_acc, mean_error,
        1 - n * o.squared / nullif(c.squared, 0) AS weighted_kappa,
        1 - n * o.linear / nullif(c.linear, 0) AS linear_kappa,
        1 - n * o.unequal / nullif(c.unequal, 0) AS unweighted_kappa
    FROM observed o JOIN chance c ON o.grp IS NOT DISTINCT FROM c.grp
)"""


def slice_report(relation: str, group_by: str, *extra_columns: str) -> str:
    columns = ", ".join(
        [group_by, "n", "strict_acc", "adjacent_acc", "weighted_kappa", *extra_columns]
    )
    return f"SELECT {columns} FROM {agreement(relation, group_by)}"
