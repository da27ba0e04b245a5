-- Price rows overlapping another row of the same SKU, by direct comparison.
SELECT a.sku_name, a.price_start_time, a.price_end_time, count(*) AS overlapping_rows
FROM (SELECT row_number() OVER () AS rid, * FROM list_prices) a
JOIN (SELECT row_number() OVER () AS rid, * FROM list_prices) b
  ON a.sku_name = b.sku_name AND a.rid <> b.rid
 AND (a.price_end_time IS NULL OR a.price_end_time > a.price_start_time)
 AND (b.price_end_time IS NULL OR b.price_end_time > b.price_start_time)
 AND (b.price_end_time IS NULL OR a.price_start_time < b.price_end_time)
 AND (a.price_end_time IS NULL OR b.price_start_time < a.price_end_time)
GROUP BY a.rid, a.sku_name, a.price_start_time, a.price_end_time
