-- Per document, its repetition, and what is left without the lines that its source often repeats.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, source, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
), lines AS MATERIALIZED (
    SELECT number, source, line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        regexp_replace(
            regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', '', 'g'), '[0-9]+', '0', 'g'
        ) AS plain
    FROM (SELECT number, source, unnest(split(text, chr(10))) AS line FROM texts)
), frequent AS (
    SELECT source, plain FROM lines WHERE plain <> '' GROUP BY source, plain
    HAVING count(DISTINCT number) > 5
), by_line AS (
    SELECT number,
        count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
        count(frequent.plain) AS n_removed_lines,
        coalesce(sum(n_words) FILTER (frequent.plain IS NOT NULL), 0)::BIGINT AS n_removed_words
    FROM lines LEFT JOIN frequent
        ON lines.source IS NOT DISTINCT FROM frequent.source AND lines.plain = frequent.plain
    GROUP BY number
), windows AS (
    SELECT number, start,
        word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later
        || ' ' || lead(word, 3) OVER later || ' ' || lead(word, 4) OVER later AS phrase
    FROM (SELECT number, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts)
    WINDOW later AS (PARTITION BY number ORDER BY start)
    QUALIFY phrase IS NOT NULL
), repeated AS (
    SELECT number, start FROM windows QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1
), by_word AS (
    SELECT number, count(DISTINCT word) AS repeats
    FROM (SELECT number, unnest(range(start, start + 5)) AS word FROM repeated) GROUP BY number
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(texts.text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
    len(regexp_extract_all(texts.text, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.2 * n_words) AS kept,
    n_removed_lines, n_removed_words
FROM documents
JOIN texts
    ON documents.source IS NOT DISTINCT FROM texts.source
    AND coalesce(documents.text, '') = texts.text
JOIN by_line USING (number)
LEFT JOIN by_word USING (number)
