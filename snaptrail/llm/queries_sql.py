"""DuckDB versions of the corpus queries that can be expressed in plain SQL. IDs are assumed to be unique."""

ARCHIVED_PAGES = """
WITH described AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
ranked AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS lowest FROM described)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > lowest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', lowest, NULL) AS refers_to
FROM ranked"""

LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
BARE_WORDS = rf"regexp_extract_all({LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
SPACED_WORD = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {BARE_WORDS} AS words FROM documents),
items AS (SELECT *, least(len(words), 10) AS width FROM (SELECT item_id, {BARE_WORDS} AS words FROM benchmark)),
item_windows AS (
    SELECT item_id, unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
text_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           array_to_string(list_sort(list(DISTINCT item)), ',') AS listed
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
        FROM text_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({LOWERED}, {SPACED_WORD}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2)) IF n <= len(words)
    ]) AS shingles
    FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""

REPEATED_WINDOWS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {SPACED_WORD}) AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
           unnest([md5(array_to_string(words[n : n + 34], ' ')) FOR n IN range(1, len(words) - 33)]) AS passage
    FROM texts
),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS seen FROM places),
marked AS (SELECT *, max(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS gone FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
