WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM counts
), earned AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms))) AS points
    FROM counts, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(points)::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN earned USING (term)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 50
