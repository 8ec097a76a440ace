, arrivals AS (SELECT order_id, min(modificationTime) AS arrived FROM docs WHERE NOT malformed GROUP BY 1)
, amounts AS (SELECT order_id, sum(line_total) AS amount FROM priced GROUP BY 1)
, timed AS (
    SELECT o.order_timestamp, m.amount,
           max(o.order_timestamp) OVER (ORDER BY a.arrived RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
    FROM orders o JOIN arrivals a ON o.order_id = a.order_id LEFT JOIN amounts m ON o.order_id = m.order_id
    WHERE o.order_timestamp IS NOT NULL
), settings AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 360, 1440, 4320]) AS minutes)
SELECT CAST(minutes AS INTEGER) AS lateness_minutes, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late) / nullif(count(late), 0) AS late_share,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(38,4)) AS late_amount
FROM (SELECT minutes, amount, coalesce(latest - order_timestamp > to_minutes(minutes), false) AS late FROM settings, timed)
GROUP BY minutes
