-- Components of documents with a Jaccard similarity of 75% or more, from all pairs that share a shingle.
-- uses: lowered_documents
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onwards AS shingle
    FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY start <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(node) AS component_id,
    doc_id = min(node) AS kept
FROM reached
GROUP BY doc_id
