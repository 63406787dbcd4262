"""DuckDB reference implementations of the text queries that can be expressed in plain SQL."""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located l LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_VECTORS_SQL = """
WITH rounded AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM rounded q JOIN rounded c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

BOILERPLATE_FREE_TEXTS_SQL = """
WITH lines AS (
    SELECT doc_id, source, site_pages, place, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT *, count(*) OVER (PARTITION BY source) AS site_pages FROM documents),
         unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages,
           content != '' AND line_pages >= 3 AND line_pages / site_pages > 0.02 AS dropped
    FROM lines
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count_if(dropped) AS dropped_lines
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, r.text, length(r.text) AS n_chars, coalesce(dropped_lines, 0)::INT AS dropped_lines
FROM documents LEFT JOIN rebuilt r USING (doc_id)
"""
