"""Independent DuckDB SQL reference queries that define the expected output of selected corpus jobs."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"
_TOKENS_SQL = rf"unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), ''))"

BM25_TOP_DOCUMENTS_SQL = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS terms FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 25 + 75 * terms * count(*) OVER () // sum(terms) OVER () AS norm FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# Reads the training documents from the table `training`.
WORD_FREQUENCY_SCORES_SQL = f"""
WITH counts AS (SELECT token, count(*) AS seen FROM (SELECT {_TOKENS_SQL} AS token FROM training) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (SELECT coalesce(sum(seen), 0) + (count(*) + 1) / 2 FROM counts)))
        AS base_score
FROM (SELECT doc_id, {_TOKENS_SQL} AS token FROM documents) LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
