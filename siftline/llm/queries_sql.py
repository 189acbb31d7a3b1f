"""DuckDB reference queries that the tests use to verify the corpus jobs with exact results."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, text_sha256
    FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
    WINDOW equal AS (PARTITION BY text_sha256)
"""

REPEATED_PASSAGES = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS list FROM documents
    ), words AS (
        SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
        FROM words
    ), judged AS (
        SELECT doc_id, word, place,
               place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
        FROM windows
    ), marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents
    ), items AS (
        SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words,
               least(len(words), 10) AS width
        FROM benchmark WHERE width > 0
    ), windows AS (
        SELECT item, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS passage FROM items
    ), passages AS (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    ), hits AS (
        SELECT doc_id, item, unnest(range(start, start + width)) AS place
        FROM passages JOIN (SELECT DISTINCT width FROM items) ON width <= len(following)
        JOIN windows ON passage = following[1 : width]
    )
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(place) > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
    ), sets AS (
        SELECT doc_id, list_distinct(
            if(len(words) = 1, words, [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:])])) AS shingles
        FROM texts
    ), members AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS (
        SELECT one.doc_id, other.doc_id AS other_id
        FROM members one JOIN members other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ), reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT reachable.doc_id, other_id FROM reachable JOIN links ON reached = links.doc_id
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM (SELECT doc_id, len(shingles) AS n_shingles FROM sets) JOIN reachable USING (doc_id)
    GROUP BY doc_id, n_shingles
"""
