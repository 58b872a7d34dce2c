"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, line_no, line,
           regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS numbered(line, line_no)
), widespread AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare
    HAVING count(DISTINCT source) + max((source IS NULL)::INT) >= 10
), cleaned AS (
    SELECT doc_id, count(widespread.bare) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (widespread.bare IS NULL), '') AS text
    FROM lines LEFT JOIN widespread ON lines.bare = widespread.bare
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_removed_lines, 0) AS n_removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

TOP_SCORING_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""
