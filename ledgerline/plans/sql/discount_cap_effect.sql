-- uses: _star
, priced AS (
  SELECT *, CASE WHEN discount > 0.20 AND discount < 1
                 THEN sales::DOUBLE * 0.8 / (1 - discount::DOUBLE) - sales::DOUBLE ELSE 0 END AS gain
  FROM f
)
SELECT category, sub_category, count(*) AS lines, count(*) FILTER (discount > 0.20 AND discount < 1) AS repriced_lines,
       sum(sales)::DECIMAL(20,4) AS total_sales, sum(profit)::DECIMAL(20,4) AS total_profit,
       sum(sales)::DOUBLE + sum(gain) AS capped_sales, sum(profit)::DOUBLE + sum(gain) AS capped_profit
FROM priced GROUP BY 1, 2
