SELECT DISTINCT path, order_id, CASE WHEN malformed THEN 'malformed' ELSE 'no_items' END AS reason
FROM docs WHERE malformed OR NOT has_items
