-- uses: _star
, cur AS (SELECT category, calendar_year, sum(sales)::DECIMAL(20,4) AS total_sales FROM f GROUP BY 1, 2)
SELECT c.category, c.calendar_year, c.total_sales, p.total_sales AS prev_year_sales,
       round((100 * (c.total_sales - p.total_sales) / NULLIF(p.total_sales, 0))::DECIMAL(38,10), 2)::DOUBLE
         AS yoy_growth_pct
FROM cur c LEFT JOIN cur p ON c.category = p.category AND p.calendar_year = c.calendar_year - 1
