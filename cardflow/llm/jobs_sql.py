"""Reference DuckDB queries that the tests use to validate the corpus job columns with exact definitions."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})"
_LOWER_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN})"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
            AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position = 1 OR lead(word, 4) OVER w IS NOT NULL
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

RULE_STATISTICS = f"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS position
    FROM (SELECT doc_id, {_WORDS} AS found FROM documents)
),
runs AS (
    SELECT *, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY position)
),
repeats AS (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS repeated FROM runs),
totals AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (covered) AS n_repeat_words
    FROM documents LEFT JOIN (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 2 PRECEDING) AS covered
        FROM repeats
    ) USING (doc_id)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS filled
    FROM documents
)
SELECT doc_id, n_words, word_chars, n_symbols, len(filled) - len(list_distinct(filled)) AS n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM totals JOIN lines USING (doc_id)
"""

# DuckDB has no CRC-32 function, so the held-out ids are passed as a query parameter.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, list_contains($held_out, doc_id) AS held_out, unnest(list_append({_LOWER_WORDS}, '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
