"""Reference DuckDB SQL defining the expected results of some corpus queries. Written for clarity, not speed."""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT pairs.doc_id, other_id
    FROM pairs JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS other_id FROM texts
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, min(other_id) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH
both_tables AS (
    SELECT *, coalesce(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
texts AS (SELECT doc_id, words FROM both_tables WHERE doc_id IS NOT NULL),
items AS (SELECT item_id, words, least(len(words), 10) AS width FROM both_tables WHERE doc_id IS NULL AND words != []),
windows AS (
    SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run FROM items
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM texts)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + len(run))) AS word FROM runs JOIN windows USING (run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::varchar, ',' ORDER BY item_id::varchar), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""

ARCHIVED_PAGES_SQL = """
WITH
payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""
