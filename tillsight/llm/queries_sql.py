"""DuckDB reference SQL for testing the corpus queries that have exactly defined results."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWER_CASE_WORDS_SQL = f"regexp_extract_all(translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}'), '{_WORD_PATTERN}')"

REPEATED_LINE_REMOVAL_SQL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            '{_UPPER}', '{_LOWER}') AS key
        FROM lines
    ), common AS (
        SELECT key, max(doc_id) AS keeper FROM keyed
        WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
            FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
    FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

SHINGLE_COMPONENTS_SQL = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct([
            array_to_string(words[start:start + 2], ' ')
            FOR start IN range(1, greatest(len(words) - 1, 2))]) END AS shingles
        FROM (SELECT doc_id, {_LOWER_CASE_WORDS_SQL} AS words FROM documents)
    ), held AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reachable (doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT r.doc_id, links.other FROM reachable r JOIN links ON links.doc_id = r.other
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY ALL)
        USING (doc_id)
"""

COSINE_COMPONENTS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0
    ), links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
        WHERE CASE WHEN len(a.vector) = len(b.vector)
            THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
    ), reachable (vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION
        SELECT r.vec_id, links.other FROM reachable r JOIN links ON links.vec_id = r.other
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reachable GROUP BY vec_id
"""
