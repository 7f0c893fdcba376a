"""Brute-force reference implementations of the corpus reports in DuckDB SQL, on the same tables."""

_WHITESPACE_DELIMITED_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_LOWERCASE_TEXT = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz')"""
_LINES_SQL = """SELECT doc_id, source, content, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, md5(coalesce(text, '')) AS content,
        string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WHITESPACE_DELIMITED_WORD}) AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, 1))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

QUALITY_VERDICTS = f"""
WITH lines AS (
    SELECT *, regexp_extract_all(line, {_WHITESPACE_DELIMITED_WORD}) AS w,
        row_number() OVER (PARTITION BY doc_id, line ORDER BY line_no) > 1 AS seen,
        array_to_string(regexp_extract_all(
            regexp_replace(lower(line), '[0-9]', '0', 'g'), {_ALPHANUMERIC_WORD}), ' ') AS normal
    FROM ({_LINES_SQL})
), marked AS (
    SELECT *, coalesce(normal, '') != ''
        AND count(DISTINCT content) OVER (PARTITION BY source, normal) > 10 AS removed
    FROM lines
), runs AS (
    SELECT doc_id, unnest(range(len(w) - 7)) AS i,
        unnest([array_to_string(w[j + 1:j + 8], ' ') FOR j IN range(len(w) - 7)]) AS run
    FROM (SELECT doc_id, regexp_extract_all(text, {_WHITESPACE_DELIMITED_WORD}) AS w FROM documents)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 8)) AS place
        FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY ALL
), measured AS (
    SELECT doc_id, sum(len(w))::BIGINT AS n_words,
        coalesce(sum(length(array_to_string(w, ''))), 0)::BIGINT AS word_chars,
        sum(len(regexp_extract_all(line, '[#*$%&|<>]')))::BIGINT AS n_symbols,
        count(*) FILTER (seen AND len(w) > 0) AS n_dup_lines,
        coalesce(any_value(n), 0) AS n_repeat_words,
        count(*) FILTER (removed) AS n_removed_lines,
        coalesce(sum(len(w)) FILTER (removed), 0)::BIGINT AS n_removed_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        n_removed_words > 0 AND n_words - n_removed_words < greatest(20, n_words / 2) AS depleted
    FROM marked LEFT JOIN repeats USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, n_removed_lines, n_removed_words, depleted
FROM measured"""

CONTAMINATION = f"""
WITH words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS w FROM documents
), passages AS (
    SELECT item_id, least(len(w), 10) AS n,
        unnest([array_to_string(w[i + 1:i + 10], ' ') FOR i IN range(greatest(len(w) - 9, 1))]) AS p
    FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS w FROM benchmark)
    WHERE len(w) > 0
), runs AS (
    SELECT doc_id, n, unnest(range(len(w) - n + 1)) AS i,
        unnest([array_to_string(w[j + 1:j + n], ' ') FOR j IN range(len(w) - n + 1)]) AS p
    FROM words, (SELECT DISTINCT n FROM passages)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
    FROM runs JOIN passages USING (n, p)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i + 1:i + 5])::INT + 1]
        FOR i IN range(0, 160, 5)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads"""

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM ({_LINES_SQL})
), marked AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS line_pages,
        count(DISTINCT doc_id) OVER (PARTITION BY source) AS host_pages,
        trimmed != '' AND line_pages >= 5 AND 50 * line_pages > host_pages AS removed
    FROM lines
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
        string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed) AS remaining
    FROM marked GROUP BY doc_id
)
SELECT doc_id, source, n_lines, n_removed_lines,
    if(text IS NULL, NULL, coalesce(remaining, '')) AS text
FROM documents JOIN rebuilt USING (doc_id)"""
