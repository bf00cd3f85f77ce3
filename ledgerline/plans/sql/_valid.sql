-- Shared CTE: delivered order lines with a validity flag (all business
-- columns present, text within the staging limits).
WITH flagged AS (
  SELECT *, (row_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL
    AND ship_mode IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
    AND country IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL
    AND region IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
    AND product_name IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
    AND profit IS NOT NULL
    AND length(order_id) <= 20 AND length(customer_id) <= 20 AND length(region) <= 20
    AND length(ship_mode) <= 30 AND length(segment) <= 30 AND length(product_id) <= 30
    AND length(category) <= 30 AND length(sub_category) <= 30
    AND length(country) <= 50 AND length(city) <= 50 AND length(state) <= 50
    AND length(postal_code) <= 10 AND length(customer_name) <= 100 AND length(product_name) <= 255) IS TRUE AS is_valid FROM order_lines
)
