-- uses: _star
SELECT DISTINCT v.row_id, v.batch_id, v.received_at, fact.sales AS loaded_sales, v.sales AS later_sales,
       fact.profit AS loaded_profit, v.profit AS later_profit
FROM valid v JOIN fact ON v.row_id = fact.row_id
WHERE v.sales <> fact.sales OR v.quantity <> fact.quantity OR v.discount <> fact.discount
   OR v.profit <> fact.profit
