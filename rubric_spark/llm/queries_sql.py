"""Brute-force DuckDB reference queries for the parts of :mod:`rubric_spark.llm.queries` that SQL can express."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
# Bitwise CRC-32 of doc_id. The constants are the reversed polynomial (0xEDB88320) and 0xFFFFFFFF.
_CHECKSUM = """xor(list_reduce(
    flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295), 4294967295)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
sized AS (SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM docs),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM sized
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word
    FROM doc_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, any_value(len(words))::BIGINT AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS members
    FROM docs WHERE len(words) > 0
),
postings AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id, coalesce(any_value(len(members)), 0)::BIGINT AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sets USING (doc_id)
GROUP BY doc_id
"""


def _assign_clusters_sql(centroids_table: str) -> str:
    return f"""(
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN {centroids_table} USING (axis)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""


def _update_centroids_sql(centroids_table: str) -> str:
    return f"""MATERIALIZED (
    SELECT cluster, axis, coalesce((total - (total % members + members) % members) // members, c) AS c
    FROM {centroids_table} LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS members
        FROM components JOIN {_assign_clusters_sql(centroids_table)} USING (vec_id) GROUP BY cluster, axis
    ) USING (cluster, axis)
)"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS MATERIALIZED (SELECT vec_id, unnest(range(64)) AS axis, unnest(vector) AS x FROM kept),
starts AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster
    FROM kept QUALIFY cluster < 40
),
centroids_0 AS (SELECT cluster, axis, x AS c FROM starts JOIN components USING (vec_id)),
{", ".join(f"centroids_{i + 1} AS {_update_centroids_sql(f'centroids_{i}')}" for i in range(5))},
digests AS (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_5 GROUP BY cluster
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM {_assign_clusters_sql("centroids_5")} JOIN digests USING (cluster)
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size,
               unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
    )
    GROUP BY ALL HAVING f >= 100
),
cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM counts candidate
    WHERE NOT EXISTS (
        FROM counts longer
        WHERE longer.lang = candidate.lang AND longer.size > candidate.size AND longer.f >= candidate.f
            AND contains(' ' || longer.phrase || ' ', ' ' || candidate.phrase || ' ')
    )
),
scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n,
           ((1000::HUGEINT * a * n) // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

# Covers only the exactly computed columns of ``language_model_scores``; Bloom filter lookups cannot be expressed in SQL.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (SELECT *, {_CHECKSUM} % 7 = 2 AS held_out FROM documents)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
