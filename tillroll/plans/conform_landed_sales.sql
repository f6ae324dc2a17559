-- Every landed sales record trimmed, typed and checked; reasons in column order.
WITH t AS (
  SELECT source_file, record_no, loaded_at,
         NULLIF(regexp_replace(op, '^\s+|\s+$', '', 'g'), '') AS op,
         NULLIF(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS order_id,
         NULLIF(regexp_replace(order_line_number, '^\s+|\s+$', '', 'g'), '') AS order_line_number,
         NULLIF(regexp_replace(sold_at, '^\s+|\s+$', '', 'g'), '') AS sold_at,
         NULLIF(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS customer_id,
         NULLIF(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '') AS sku,
         NULLIF(regexp_replace(store_id, '^\s+|\s+$', '', 'g'), '') AS store_id,
         NULLIF(regexp_replace(employee_id, '^\s+|\s+$', '', 'g'), '') AS employee_id,
         NULLIF(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '') AS quantity,
         NULLIF(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '') AS unit_price,
         NULLIF(regexp_replace(discount_amount, '^\s+|\s+$', '', 'g'), '') AS discount_amount,
         NULLIF(regexp_replace(tax_amount, '^\s+|\s+$', '', 'g'), '') AS tax_amount,
         NULLIF(regexp_replace(gross_amount, '^\s+|\s+$', '', 'g'), '') AS gross_amount,
         NULLIF(regexp_replace(net_amount, '^\s+|\s+$', '', 'g'), '') AS net_amount,
         NULLIF(regexp_replace(payment_method, '^\s+|\s+$', '', 'g'), '') AS payment_method
  FROM landed_sales)
SELECT source_file, record_no, loaded_at,
       CASE WHEN op IN ('I', 'U', 'D') THEN op END AS op,
       order_id AS order_id,
       CASE WHEN regexp_matches(order_line_number, '^[+-]?[0-9]+$') THEN TRY_CAST(order_line_number AS BIGINT) END AS order_line_number,
       try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at,
       customer_id AS customer_id,
       sku AS sku,
       store_id AS store_id,
       employee_id AS employee_id,
       CASE WHEN regexp_matches(quantity, '^[+-]?[0-9]+$') THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
       CASE WHEN (regexp_matches(unit_price, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(unit_price, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(unit_price, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 10000000000) THEN CAST(round(TRY_CAST(regexp_extract(unit_price, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(12,2)) END AS unit_price,
       CASE WHEN (regexp_matches(discount_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(discount_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(discount_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 10000000000) THEN CAST(round(TRY_CAST(regexp_extract(discount_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(12,2)) END AS discount_amount,
       CASE WHEN (regexp_matches(tax_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(tax_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(tax_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 10000000000) THEN CAST(round(TRY_CAST(regexp_extract(tax_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(12,2)) END AS tax_amount,
       CASE WHEN (regexp_matches(gross_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(gross_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(gross_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 1000000000000) THEN CAST(round(TRY_CAST(regexp_extract(gross_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(14,2)) END AS gross_amount,
       CASE WHEN (regexp_matches(net_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(net_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(net_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 1000000000000) THEN CAST(round(TRY_CAST(regexp_extract(net_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(14,2)) END AS net_amount,
       payment_method AS payment_method,
       len(reasons) = 0 AS accepted, reasons
FROM (
  SELECT *, list_filter([
    CASE WHEN op IS NULL THEN 'null:op' WHEN op NOT IN ('I', 'U', 'D') THEN 'cast:op' END,
    CASE WHEN order_id IS NULL THEN 'null:order_id' WHEN length(order_id) > 50 THEN 'length:order_id' END,
    CASE WHEN order_line_number IS NOT NULL AND (CASE WHEN regexp_matches(order_line_number, '^[+-]?[0-9]+$') THEN TRY_CAST(order_line_number AS BIGINT) END) IS NULL THEN 'cast:order_line_number' END,
    CASE WHEN sold_at IS NULL THEN 'null:sold_at' WHEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'cast:sold_at' END,
    CASE WHEN length(customer_id) > 50 THEN 'length:customer_id' END,
    CASE WHEN sku IS NULL THEN 'null:sku' WHEN length(sku) > 50 THEN 'length:sku' END,
    CASE WHEN store_id IS NULL THEN 'null:store_id' WHEN length(store_id) > 50 THEN 'length:store_id' END,
    CASE WHEN length(employee_id) > 50 THEN 'length:employee_id' END,
    CASE WHEN quantity IS NOT NULL AND (CASE WHEN regexp_matches(quantity, '^[+-]?[0-9]+$') THEN TRY_CAST(quantity AS BIGINT) END) IS NULL THEN 'cast:quantity' END,
    CASE WHEN unit_price IS NOT NULL AND NOT regexp_matches(unit_price, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'cast:unit_price' WHEN unit_price IS NOT NULL AND NOT (regexp_matches(unit_price, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(unit_price, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(unit_price, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 10000000000) THEN 'precision:unit_price' END,
    CASE WHEN discount_amount IS NOT NULL AND NOT regexp_matches(discount_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'cast:discount_amount' WHEN discount_amount IS NOT NULL AND NOT (regexp_matches(discount_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(discount_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(discount_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 10000000000) THEN 'precision:discount_amount' END,
    CASE WHEN tax_amount IS NOT NULL AND NOT regexp_matches(tax_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'cast:tax_amount' WHEN tax_amount IS NOT NULL AND NOT (regexp_matches(tax_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(tax_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(tax_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 10000000000) THEN 'precision:tax_amount' END,
    CASE WHEN gross_amount IS NOT NULL AND NOT regexp_matches(gross_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'cast:gross_amount' WHEN gross_amount IS NOT NULL AND NOT (regexp_matches(gross_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(gross_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(gross_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 1000000000000) THEN 'precision:gross_amount' END,
    CASE WHEN net_amount IS NOT NULL AND NOT regexp_matches(net_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'cast:net_amount' WHEN net_amount IS NOT NULL AND NOT (regexp_matches(net_amount, '^[+-]?[0-9]+(\.[0-9]+)?$') AND round(TRY_CAST(regexp_extract(net_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) IS NOT NULL AND abs(round(TRY_CAST(regexp_extract(net_amount, '^([+-]?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)) < 1000000000000) THEN 'precision:net_amount' END,
    CASE WHEN length(payment_method) > 50 THEN 'length:payment_method' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM t) s
