-- Each document's words inside benchmark windows, found by joining all windows of both sides.
-- uses: lowered_documents
WITH docs AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 13) AS size
    FROM benchmark
    WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS wording
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
), doc_windows AS (
    SELECT doc_id, size, start, string_agg(word, ' ') OVER onwards AS wording
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    )
    WINDOW onwards AS (PARTITION BY doc_id, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM doc_windows JOIN item_windows USING (size, wording)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
