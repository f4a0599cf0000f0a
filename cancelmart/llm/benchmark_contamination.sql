-- Per document, the words that lie in a 13-word window of a benchmark item, or in a shorter item.
WITH texts AS (
    SELECT true AS is_item, NULL AS doc_id, item_id::VARCHAR AS item_id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, NULL, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, doc_id, item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT number, is_item, item_id, width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([
            array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
        ]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT DISTINCT doc.number, item.item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), runs AS (
    SELECT *, word - row_number() OVER (PARTITION BY number, item_id ORDER BY word) AS run FROM hits
), stretches AS (
    SELECT number, item_id, min(word) AS start, max(word) + 1 AS stop
    FROM runs GROUP BY number, item_id, run
), listed AS (
    SELECT number,
        string_agg(concat_ws(':', item_id, start, stop), ',' ORDER BY start, stop, item_id)
        AS matches
    FROM stretches GROUP BY number
), counted AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated,
    coalesce(matches, '') AS matches
FROM split LEFT JOIN counted USING (number) LEFT JOIN listed USING (number)
WHERE NOT is_item
