WITH prices AS (
    SELECT item_name, item_size, valid_from AS changed_on, arg_max(unit_price, price_id) AS new_price
    FROM pizza_menu GROUP BY ALL
), new_prices AS (
    SELECT *, lag(new_price) OVER (PARTITION BY item_name, item_size ORDER BY changed_on) AS old_price
    FROM prices QUALIFY old_price IS DISTINCT FROM new_price
), changes AS (
    SELECT *, least(28, changed_on - lag(changed_on) OVER in_turn)::INT AS days_before,
           least(28, lead(changed_on) OVER in_turn - changed_on)::INT AS days_after
    FROM new_prices WINDOW in_turn AS (PARTITION BY item_name, item_size ORDER BY changed_on)
    QUALIFY old_price IS NOT NULL
), sold AS (
    SELECT item_name, item_size, order_ts::DATE AS sold_on, sum(quantity) AS units
    FROM pizza_lines WHERE quantity > 0 GROUP BY ALL
), around AS (
    SELECT c.*, sold_on < changed_on AS earlier, units,
           CASE WHEN s.item_name = c.item_name AND s.item_size = c.item_size THEN units ELSE 0 END AS own_units
    FROM changes c LEFT JOIN sold s ON sold_on BETWEEN changed_on - days_before AND changed_on + days_after - 1
), shares AS (
    SELECT item_name, item_size, changed_on, old_price, new_price, days_before, days_after,
           coalesce(sum(own_units) FILTER (earlier), 0)::BIGINT AS units_before,
           sum(own_units) FILTER (earlier) / sum(units) FILTER (earlier) AS share_before,
           coalesce(sum(own_units) FILTER (NOT earlier), 0)::BIGINT AS units_after,
           sum(own_units) FILTER (NOT earlier) / sum(units) FILTER (NOT earlier) AS share_after
    FROM around GROUP BY ALL
)
SELECT *, CASE WHEN share_before > 0 AND share_after > 0 AND sign(old_price) * sign(new_price) > 0
               THEN ln(share_after / share_before) / ln(new_price / old_price) END AS elasticity
FROM shares
