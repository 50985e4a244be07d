"""DuckDB reference SQL for the basket queries.

A recursive CTE extends itemsets one item at a time, tracking the baskets that contain each.
"""


def _itemsets_cte(support_percent: int) -> str:
    return f"""
total AS (SELECT count(*) AS n FROM baskets),
items AS (
    SELECT item, list(DISTINCT basket_id) AS holders
    FROM (SELECT basket_id, unnest(item_list) AS item FROM baskets) WHERE item <> ''
    GROUP BY item HAVING 100 * len(holders) >= {support_percent} * (SELECT n FROM total)
),
grown(itemset, holders) AS (
    SELECT [item], holders FROM items
    UNION ALL
    SELECT list_append(itemset, item), list_intersect(grown.holders, items.holders) AS shared
    FROM grown JOIN items ON item > itemset[-1] CROSS JOIN total
    WHERE 100 * len(shared) >= {support_percent} * n
),
itemsets AS (
    SELECT itemset, len(itemset)::INT AS item_count, len(holders) AS basket_count,
        basket_count / n AS support
    FROM grown CROSS JOIN total
)"""


def rules(support_percent: int, confidence_percent: int) -> str:
    """Build the association rules query for the given support and confidence thresholds."""
    return f"""
WITH RECURSIVE {_itemsets_cte(support_percent)},
parts AS (
    SELECT itemset, basket_count, support, []::VARCHAR[] AS taken FROM itemsets
    UNION ALL
    SELECT itemset, basket_count, support, list_append(taken, item)
    FROM (SELECT *, unnest(itemset) AS item FROM parts) WHERE item > coalesce(taken[-1], '')
)
SELECT a.itemset AS antecedent, c.itemset AS consequent, a.support AS antecedent_support,
    c.support AS consequent_support, whole.support,
        whole.basket_count / a.basket_count AS confidence,
    confidence / c.support AS lift, whole.support - a.support * c.support AS leverage,
    CASE WHEN confidence = 1 THEN 'Infinity'::DOUBLE ELSE (1 - c.support) / (1 - confidence) END
        AS conviction
FROM parts whole JOIN itemsets a ON a.itemset = taken
JOIN itemsets c ON c.itemset = [item FOR item IN whole.itemset IF NOT list_contains(taken, item)]
WHERE 100 * whole.basket_count >= {confidence_percent} * a.basket_count
"""


BASKET_FREQUENT_ITEMSETS = f"WITH RECURSIVE {_itemsets_cte(10)} SELECT * FROM itemsets"
BASKET_LIST_RULES = rules(40, 80)
