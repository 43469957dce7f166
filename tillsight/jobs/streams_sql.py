"""DuckDB reference queries for :mod:`tillsight.jobs.streams` results with no batch equivalent."""

from tillsight.jobs.shared_sql import ARTICLES, tf_idf_sql

SHOP_ITEM_TOTALS = """
    SELECT shop_id, item_name, count(*) AS line_count, sum(qty)::BIGINT AS total_qty
    FROM (SELECT DISTINCT * FROM order_items)
    WHERE shop_id IS NOT NULL AND item_name IS NOT NULL AND qty IS NOT NULL
    GROUP BY ALL
"""

TERM_STATISTICS = f"""
    SELECT term, sum(tf)::BIGINT AS occurrences, df, idf FROM ({tf_idf_sql(ARTICLES)})
    GROUP BY ALL
"""
