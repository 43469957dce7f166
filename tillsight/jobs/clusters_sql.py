"""DuckDB reference queries for the deterministic results of :mod:`tillsight.jobs.clusters`."""

VALID_EMBEDDINGS = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
"""

NEAREST_LABEL_CENTRES = f"""
    WITH coordinates AS (
        SELECT vec_id, label, unnest(range(64)) AS axis, unnest(vector) AS x
        FROM ({VALID_EMBEDDINGS})
    ),
    centres AS (
        SELECT label AS cluster, axis, avg(x) AS mean FROM coordinates
        WHERE label IS NOT NULL GROUP BY ALL
    )
    SELECT vec_id, cluster, sum((x - mean) ** 2) AS squared_distance
    FROM coordinates JOIN centres USING (axis)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY squared_distance, cluster) = 1
"""
