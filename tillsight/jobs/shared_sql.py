"""DuckDB SQL fragments shared by the reference queries that validate several jobs.

The queries favor simplicity over performance, so that they verify the Spark code independently
instead of mirroring its implementation.
"""

INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"

IS_PAID = "order_status IN ('SUCCESS', 'REFUND', 'PARTIAL_REFUND')"

CURRENT_ORDERS = """
    SELECT * FROM trade_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""

PAID_LINES = f"""
    SELECT l.*, o.member_id
    FROM (SELECT DISTINCT * FROM order_items) l JOIN ({CURRENT_ORDERS}) o USING (order_id)
    WHERE {IS_PAID}
"""

ARTICLES = "SELECT doc_id AS doc, body AS text FROM articles WHERE body IS NOT NULL"

SOLD_NAMES = """
    SELECT row_number() OVER () AS doc, item_name AS text FROM order_items
    WHERE item_name IS NOT NULL
"""


def tokens(documents_query: str) -> str:
    """Build SQL that tokenizes ``doc, text`` rows into ``doc``, ``token_no`` and ``term``."""
    return rf"""
        WITH RECURSIVE
        to_cut AS MATERIALIZED ({documents_query}),
        texts AS MATERIALIZED (
            SELECT row_number() OVER () AS text_id, text FROM (SELECT DISTINCT text FROM to_cut)
        ),
        places AS MATERIALIZED (
            SELECT text_id, unnest(range(1, length(text) + 1)) AS place,
                   unnest(string_split(text, '')) AS letter
            FROM texts WHERE text <> ''
        ),
        looking_ahead AS MATERIALIZED (
            SELECT text_id, place, letter, string_agg(letter, '') OVER (
                PARTITION BY text_id ORDER BY place
                ROWS BETWEEN CURRENT ROW
                AND (SELECT coalesce(max(length(term)), 1) FROM lexicon) FOLLOWING
            ) AS ahead
            FROM places
        ),
        longest_terms AS (
            SELECT text_id, place, arg_max(term, length(term)) AS term
            FROM looking_ahead JOIN lexicon ON letter = term[1] AND starts_with(ahead, term)
            GROUP BY ALL
        ),
        pieces AS MATERIALIZED (
            SELECT text_id, place, CASE
                WHEN term IS NOT NULL THEN term
                WHEN regexp_matches(letter, '[A-Za-z0-9]')
                    THEN regexp_extract(substr(text, place), '^[A-Za-z0-9]+')
                ELSE letter END AS piece
            FROM places JOIN texts USING (text_id) LEFT JOIN longest_terms USING (text_id, place)
        ),
        walk AS (
            SELECT * FROM pieces WHERE place = 1
            UNION ALL
            SELECT p.* FROM walk w
            JOIN pieces p ON p.text_id = w.text_id AND p.place = w.place + length(w.piece)
        ),
        trimmed AS (
            SELECT text_id, place,
                   regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
            FROM walk
        )
        SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY place) - 1)::INT AS token_no, term
        FROM to_cut JOIN texts USING (text) JOIN trimmed USING (text_id)
        WHERE term <> ''
    """


def tf_idf_sql(documents_query: str, tokens_query: str | None = None) -> str:
    """Build SQL for ``doc``, ``term``, ``tf``, ``df`` and ``idf`` from ``doc, text`` rows."""
    return f"""
        WITH corpus AS MATERIALIZED ({documents_query})
        SELECT doc, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
               ln((SELECT count(*) + 1 FROM corpus) / (df + 1)) AS idf
        FROM ({tokens_query or tokens("FROM corpus")})
        GROUP BY doc, term
    """


def distinct_term_weights_sql(documents_query: str) -> str:
    """Build SQL for the distinct ``term, tf, weight`` rows that have a non-zero TF-IDF weight."""
    return f"""
        SELECT DISTINCT term, tf, tf * idf AS weight FROM ({tf_idf_sql(documents_query)})
        WHERE idf <> 0
    """


def frequent_itemsets_sql(baskets_query: str) -> str:
    """Build SQL that mines frequent itemsets from ``owner, items`` rows.

    The output columns are ``owner``, ``items``, ``freq`` and ``basket_count``.
    """
    return f"""
        WITH RECURSIVE
        numbered AS MATERIALIZED (
            SELECT row_number() OVER () AS basket, owner, items,
                   count(*) OVER (PARTITION BY owner) AS basket_count
            FROM ({baskets_query})
        ),
        held AS MATERIALIZED (
            SELECT DISTINCT basket, owner, basket_count, item
            FROM (SELECT *, unnest(items) AS item FROM numbered) WHERE item <> ''
        ),
        grown AS (
            SELECT basket, owner, basket_count, [item] AS items FROM held
            QUALIFY 100 * count(*) OVER (PARTITION BY owner, item) >= 3 * basket_count
            UNION ALL
            SELECT g.basket, g.owner, g.basket_count, list_append(g.items, h.item)
            FROM grown g JOIN held h ON h.basket = g.basket AND h.item > g.items[-1]
            QUALIFY 100 * count(*) OVER (PARTITION BY g.owner, g.items, h.item)
                >= 3 * g.basket_count
        )
        SELECT owner, items, count(*) AS freq, basket_count FROM grown GROUP BY ALL
    """


def association_rules_sql(baskets_query: str) -> str:
    """Build SQL that derives association rules from the frequent itemsets of the baskets.

    The output columns are ``owner``, ``antecedent``, ``consequent``, ``freq`` and ``confidence``.
    """
    return f"""
        WITH frequent AS MATERIALIZED ({frequent_itemsets_sql(baskets_query)})
        SELECT whole.owner, array_to_string(part.items, ',') AS antecedent, consequent, whole.freq,
               whole.freq / part.freq AS confidence
        FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
        JOIN frequent part ON part.owner = whole.owner
            AND part.items = list_filter(whole.items, lambda item: item <> consequent)
        WHERE 10 * whole.freq >= 3 * part.freq
    """


def kmeans_thresholds_sql(values_query: str) -> str:
    """Build SQL for ``owner, threshold`` after 20 k-means iterations on ``owner, value`` rows."""
    # Clamp to [min, max] so that rounding error cannot shift the mean of identical values.
    clamped_mean = """least(
        greatest(favg(value) FILTER ({0}), min(value) FILTER ({0})), max(value) FILTER ({0}))"""
    return f"""
        WITH RECURSIVE
        points AS MATERIALIZED (SELECT owner, value::DOUBLE AS value FROM ({values_query})),
        steps AS (
            SELECT owner, 0 AS step, min(value) AS low, (min(value) + max(value)) / 2 AS middle,
                   max(value) AS high
            FROM points GROUP BY owner
            UNION ALL
            SELECT owner, step + 1,
                   coalesce({clamped_mean.format("nearest = 0")}, low),
                   coalesce({clamped_mean.format("nearest = 1")}, middle),
                   coalesce({clamped_mean.format("nearest = 2")}, high)
            FROM (
                SELECT *, (2 * value > low + middle)::INT + (2 * value > middle + high)::INT
                    AS nearest
                FROM steps JOIN points USING (owner) WHERE step < 20
            )
            GROUP BY owner, step, low, middle, high
        )
        SELECT owner, greatest(high, 0) AS threshold FROM steps WHERE step = 20
    """


def roc_auc_sql(scores_query: str) -> str:
    """Build SQL that computes ROC AUC from the rank sums of ``owner, score, label`` rows.

    The output columns are ``owner``, ``positives``, ``negatives`` and ``roc_area``.
    """
    return f"""
        SELECT owner, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives,
               (sum(average_rank * label) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS roc_area
        FROM (SELECT *, {average_rank_sql("score")} AS average_rank FROM ({scores_query}))
        GROUP BY owner
    """


def average_rank_sql(order_col: str) -> str:
    """Build a SQL expression that ranks rows per ``owner``, giving ties their average rank."""
    return f"""
        rank() OVER (PARTITION BY owner ORDER BY {order_col})
            + (count(*) OVER (PARTITION BY owner, {order_col}) - 1) / 2
    """
