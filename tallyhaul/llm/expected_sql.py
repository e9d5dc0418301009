"""DuckDB reference SQL for testing corpus queries, or the parts of them with exact results."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^ \t-\r]+')"

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
           AS rank, vec_id, score::BIGINT AS score
    FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, {_WORDS.format("lower(text)")} AS words,
               min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS copy_of
        FROM documents
    ), shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, unnest(
                  [words[i:i + 4] FOR i IN generate_series(1, greatest(len(words) - 4, 1))]
              ) AS shingle FROM texts)
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ), reached (doc_id, lower_id) AS (
        SELECT doc_id, doc_id FROM texts
        UNION
        SELECT other, lower_id FROM reached JOIN links USING (doc_id) WHERE lower_id < other
    )
    SELECT doc_id, (SELECT min(lower_id) FROM reached r WHERE r.doc_id = t.doc_id) AS class_id,
           (SELECT count(*) FROM links l WHERE l.doc_id = t.doc_id) AS n_links, copy_of
    FROM texts t
"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
                 CASE WHEN strlen(payload) >= 1000
                      THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id)
                 END AS refers_to
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""
