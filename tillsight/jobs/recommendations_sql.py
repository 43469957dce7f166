"""DuckDB reference queries for deterministic results of :mod:`tillsight.jobs.recommendations`."""

from tillsight.jobs.clusters_sql import VALID_EMBEDDINGS

# Brute-force cross join of all member-item pairs; only practical for small test datasets.
TOP_ITEMS_BY_INNER_PRODUCT = f"""
    WITH factors AS MATERIALIZED ({VALID_EMBEDDINGS})
    SELECT member_id,
           row_number() OVER (PARTITION BY member_id ORDER BY score DESC, item_id)::INT AS place,
           item_id, score
    FROM (
        SELECT m.vec_id AS member_id, i.vec_id AS item_id,
               list_dot_product(m.vector, i.vector) AS score
        FROM factors m, factors i
    )
    QUALIFY place <= 10
"""
