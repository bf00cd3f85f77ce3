-- uses: _star
SELECT sales_key, order_id, sales FROM f
WHERE sales * (SELECT count(*) FROM f) > (SELECT sum(sales) FROM f)
