"""DuckDB reference queries for the results, or partial results, that SQL can express exactly."""

EXACT_DUPLICATE_GROUPS = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

BASE_QUALITY_MEASURES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT serial, place,
        list(word) OVER (PARTITION BY serial ORDER BY place
            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT serial, place FROM windows
    WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY serial, eight) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS repeats
    FROM repeated, range(8) AS steps(step)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (serial)
"""

RESPONSES_AND_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS revisits,
        first_value(page_id) OVER copies AS original
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN original END AS refers_to
FROM ranked
"""
