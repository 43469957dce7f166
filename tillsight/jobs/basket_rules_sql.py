"""DuckDB reference queries for the exact jobs in :mod:`tillsight.jobs.basket_rules`."""

from tillsight.jobs.shared_sql import frequent_itemsets_sql, association_rules_sql

_ALL_BASKETS = """
    SELECT 0 AS owner, basket_id, string_split(item_list, ',') AS items FROM sold_baskets
    WHERE item_list IS NOT NULL
"""
_MERCHANT_BASKETS = """
    SELECT business_id AS owner, string_split(item_list, ',') AS items FROM sold_baskets
    WHERE item_list IS NOT NULL AND business_id IS NOT NULL
"""

FREQUENT_ITEMSETS = f"""
    SELECT array_to_string(s.items, ',') AS items, len(s.items)::INT AS item_count, freq
    FROM ({frequent_itemsets_sql(_ALL_BASKETS)}) s
"""

ASSOCIATION_RULES = (
    f"SELECT * EXCLUDE (owner) FROM ({association_rules_sql(_ALL_BASKETS)})"
)

RULE_SUGGESTIONS = f"""
    SELECT basket_id, consequent AS item, max(confidence) AS confidence
    FROM ({_ALL_BASKETS}) JOIN ({ASSOCIATION_RULES})
        ON list_has_all(items, string_split(antecedent, ',')) AND NOT list_has(items, consequent)
    GROUP BY ALL
"""

MERCHANT_FREQUENT_ITEMSETS = f"""
    SELECT owner AS business_id, array_to_string(items, ',') AS items, freq, basket_count
    FROM ({frequent_itemsets_sql(_MERCHANT_BASKETS)})
"""

MERCHANT_ASSOCIATION_RULES = f"""
    SELECT owner AS business_id, * EXCLUDE (owner) FROM ({association_rules_sql(_MERCHANT_BASKETS)})
"""

MERCHANT_RULE_SUGGESTIONS = f"""
    SELECT business_id, basket_id, consequent AS item, max(confidence) AS confidence
    FROM (SELECT *, string_split(item_list, ',') AS items FROM sold_baskets)
    JOIN ({MERCHANT_ASSOCIATION_RULES}) USING (business_id)
    WHERE list_has_all(items, string_split(antecedent, ',')) AND NOT list_has(items, consequent)
    GROUP BY ALL
"""
