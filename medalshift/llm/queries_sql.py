"""Brute-force DuckDB reference queries for the built-in text jobs that can be expressed in SQL."""

import string

LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {ALPHANUMERIC_WORDS} AS words FROM benchmark),
texts AS (SELECT doc_id, {ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
),
stretches AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM ahead),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + windows.size)) AS hit
    FROM stretches JOIN windows
    ON windows.size = stretches.size AND passage = array_to_string(words[1:stretches.size], ' ')
),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS found
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {WHITESPACE_SPLIT_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)"""
