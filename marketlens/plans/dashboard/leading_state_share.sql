WITH dim_sellers AS (
    SELECT s.seller_id, s.seller_city, s.seller_state,
           COALESCE(x.n_items, 0)::BIGINT AS nb_items_sold,
           COALESCE(x.n_orders, 0)::BIGINT AS nb_orders,
           COALESCE(x.rev, 0)::DECIMAL(22,2) AS total_revenue,
           COALESCE(x.freight, 0)::DECIMAL(22,2) AS total_freight_collected
    FROM shop_sellers s
    LEFT JOIN (SELECT seller_id, COUNT(*) AS n_items, COUNT(DISTINCT order_id) AS n_orders,
                      SUM(price) AS rev, SUM(freight_value) AS freight
               FROM order_lines GROUP BY seller_id) x ON x.seller_id = s.seller_id
),
sellers_by_state AS (
    SELECT seller_state, COUNT(*)::BIGINT AS nb_sellers, SUM(total_revenue)::DOUBLE AS revenue
    FROM dim_sellers GROUP BY seller_state
)
SELECT seller_state, ROUND(100.0::DOUBLE * revenue / NULLIF(SUM(revenue) OVER (), 0), 6) AS share_pct
FROM sellers_by_state
ORDER BY revenue DESC, seller_state ASC NULLS LAST LIMIT 1
