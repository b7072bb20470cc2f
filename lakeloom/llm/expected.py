"""Brute-force DuckDB SQL for the expected results of two queries. Each table is read from a view of the same name."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded WHERE item_id IS NULL),
item_windows AS (
    SELECT DISTINCT item_id, words[first : first + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS first FROM worded WHERE doc_id IS NULL)
    WHERE len(words) > 0
),
document_windows AS (
    SELECT doc_id, place, following[1 : size] AS passage
    FROM (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following,
            unnest((SELECT list(DISTINCT len(passage)) FROM item_windows)) AS size
        FROM words
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, place + unnest(range(len(passage))) AS hit
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
"""

REPEATED_BYTES_SQL = """
WITH bytes AS (
    SELECT doc_id, unnest(pairs) AS byte, unnest(range(len(pairs))) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents)
),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS string
    FROM bytes
),
repeats AS (
    SELECT doc_id, place, byte, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
