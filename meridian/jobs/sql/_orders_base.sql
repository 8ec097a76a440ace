-- Shared CTEs: parse each landed file, keep one document per order id, and
-- list its items.  Included at the top of the order queries' reference SQL.
WITH first_listings AS (
    SELECT * FROM order_files QUALIFY rank() OVER (PARTITION BY path ORDER BY modificationTime) = 1
), listings AS (
    SELECT path, modificationTime, decode(content) AS txt FROM first_listings
), parsed AS (
    SELECT path, modificationTime, txt,
           NOT coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS malformed
    FROM listings
), valid AS (
    SELECT path, modificationTime, malformed, CASE WHEN NOT malformed THEN txt END AS jtxt FROM parsed
), docs AS (
    SELECT path, modificationTime, malformed,
           json_extract_string(jtxt, '$.order_id') AS order_id,
           json_extract_string(jtxt, '$.customer_id') AS customer_id,
           json_extract_string(jtxt, '$.order_timestamp') AS ts_text,
           CASE WHEN json_type(jtxt, '$.products') = 'ARRAY' THEN json_extract(jtxt, '$.products') END AS products,
           coalesce(json_type(jtxt, '$.products') = 'ARRAY' AND json_array_length(json_extract(jtxt, '$.products')) > 0, false) AS has_items
    FROM valid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY malformed, NOT has_items, modificationTime, path) AS rn
    FROM docs
), orders AS (
    SELECT order_id, customer_id, products,
           CASE
             WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
               THEN TRY_CAST(replace(replace(ts_text, 'T', ' '), 'Z', '') AS TIMESTAMP)
             WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN TRY_CAST(ts_text AS TIMESTAMP)
           END AS order_timestamp
    FROM ranked WHERE rn = 1 AND NOT malformed AND has_items
), items AS (
    SELECT o.order_id, o.customer_id, o.order_timestamp, i AS item_position,
           json_extract_string(o.products, '$[' || i || '].product_id') AS product_id,
           json_extract_string(o.products, '$[' || i || '].quantity') AS quantity,
           json_extract_string(o.products, '$[' || i || '].unit_price') AS unit_price
    FROM orders o, range(CAST(json_array_length(o.products) AS BIGINT)) r(i)
), priced AS (
    SELECT *,
           TRY_CAST(trim(quantity) AS DECIMAL(20,2)) AS qty,
           CAST(TRY_CAST(trim(quantity) AS DECIMAL(20,2)) * TRY_CAST(trim(unit_price) AS DECIMAL(20,2)) AS DECIMAL(38,4)) AS line_total
    FROM items
)
