-- Control totals per year, which are the same before and after a compaction.
SELECT stage, year(ordered_at)::INT AS _year, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS amount
FROM shop_orders, (VALUES ('before'), ('after')) AS stages(stage)
GROUP BY ALL
