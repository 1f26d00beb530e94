WITH recorded AS (
    SELECT store_id, order_ts::DATE AS sold_on, coalesce(sum(total_price), 0) AS revenue
    FROM pizza_lines WHERE order_ts IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS sold_on
    FROM recorded GROUP BY store_id
), valued AS (
    SELECT *, coalesce(avg(revenue) OVER (PARTITION BY store_id, isodow(sold_on), date_trunc('month', sold_on)),
                       avg(revenue) OVER (PARTITION BY store_id, isodow(sold_on)),
                       avg(revenue) OVER (PARTITION BY store_id)) AS usual,
           date_diff('month', max(sold_on) FILTER (revenue IS NOT NULL) OVER (PARTITION BY store_id ORDER BY sold_on),
                     min(sold_on) FILTER (revenue IS NOT NULL) OVER (PARTITION BY store_id ORDER BY sold_on DESC)) > 1 AS idle
    FROM calendar LEFT JOIN recorded USING (store_id, sold_on)
)
SELECT store_id, date_trunc('month', sold_on)::DATE AS month_start, count(revenue) AS recorded_days,
       coalesce(sum(revenue), 0) AS recorded_revenue, count(*) FILTER (revenue IS NULL AND NOT idle) AS missing_days,
       coalesce(sum(usual) FILTER (revenue IS NULL AND NOT idle), 0) AS assumed_revenue,
       count(*) FILTER (idle) AS idle_days
FROM valued
GROUP BY ALL
