WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
),
terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE is_document GROUP BY id, term),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, sum(n) AS all_terms FROM lengths),
holders AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
scores AS (
    SELECT terms.id AS item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * documents + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * documents // all_terms)))
    ) AS BIGINT) AS score
    FROM terms JOIN counts USING (term) JOIN holders USING (term) JOIN lengths USING (doc_id), corpus
    WHERE NOT is_document
    GROUP BY terms.id, doc_id
),
ranked AS (
    SELECT item_id,
        CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
        doc_id, score
    FROM scores
    WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 20
