"""DuckDB SQL reference implementations of the jobs with exactly specified output. Not designed to scale."""

_WORD = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place = 0 OR place + 5 <= n),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other, a.n + b.n = 2 * shared AS is_same
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS class_size,
    coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_same), doc_id) AS set_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

HOST_QUALITY = f"""
WITH
worded AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id),
counted AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines) AS failed
    FROM worded LEFT JOIN covered USING (doc_id)),
hosts AS (
    SELECT host, count(*) AS n, count_if(failed) AS k, sum(count_if(failed)) OVER () / sum(count(*)) OVER () AS mean
    FROM counted WHERE host IS NOT NULL GROUP BY host),
moments AS (
    SELECT mean, mean * (1 - mean) AS variance, sum(n) - sum(n * n) / sum(n) - (count(*) - 1) AS evidence,
        sum(n * pow(k / n - mean, 2)) - variance * (count(*) - 1) AS excess
    FROM hosts GROUP BY mean),
verdicts AS (
    SELECT host,
        if(excess > 0 AND evidence > 0, least(greatest(variance * evidence / excess - 1, 2), 200), 200) AS strength,
        (k + mean * strength) / (n + strength) AS host_rate, least(host_rate, k / n) > 0.5 AS blocked
    FROM hosts JOIN moments USING (mean))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR coalesce(blocked, false)) AS kept, host, host_rate, coalesce(blocked, false) AS host_blocked
FROM counted LEFT JOIN verdicts USING (host)
"""
