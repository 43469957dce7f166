"""DuckDB reference queries for :mod:`tillsight.jobs.members`."""

from tillsight.jobs.shared_sql import INTEGER_PATTERN, PAID_LINES

CARD_MEMBER_IDS = f"""
    SELECT row_key, written_at,
           CASE WHEN regexp_full_match(cell_value::TEXT, '{INTEGER_PATTERN}')
                THEN try_cast(cell_value::TEXT AS BIGINT) END AS member_id
    FROM member_cells
    WHERE col_family = 'profile' AND qualifier = 'id'
      AND row_key >= '700001-2000000000' AND row_key < '700001-9000000000'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC) = 1
"""

PURCHASE_COUNTS = f"""
    SELECT member_id, item_id, count(*) AS num,
           max(count(*)) OVER (PARTITION BY member_id) AS max_num,
           CASE WHEN max_num >= 10 THEN 100 * num / max_num END AS rating
    FROM ({PAID_LINES}) WHERE member_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY member_id, item_id
"""

PURCHASES_OF_DAY = """
    SELECT member_id, item_id, num, max_num, dt FROM member_purchases WHERE dt = '20151218'
"""

PURCHASE_RATINGS = """
    SELECT dt, member_id, item_id, 100 * num::BIGINT / max_num AS rating FROM member_purchases
    WHERE member_id IS NOT NULL AND item_id IS NOT NULL AND num IS NOT NULL AND max_num >= 10
"""
