-- uses: _prepared
SELECT 'sales' AS measure, CASE WHEN isnan(corr(sales::DOUBLE, sales::DOUBLE)) THEN NULL ELSE corr(sales::DOUBLE, sales::DOUBLE) END AS sales, CASE WHEN isnan(corr(sales::DOUBLE, profit::DOUBLE)) THEN NULL ELSE corr(sales::DOUBLE, profit::DOUBLE) END AS profit, CASE WHEN isnan(corr(sales::DOUBLE, quantity::DOUBLE)) THEN NULL ELSE corr(sales::DOUBLE, quantity::DOUBLE) END AS quantity, CASE WHEN isnan(corr(sales::DOUBLE, discount::DOUBLE)) THEN NULL ELSE corr(sales::DOUBLE, discount::DOUBLE) END AS discount, CASE WHEN isnan(corr(sales::DOUBLE, shipping_days::DOUBLE)) THEN NULL ELSE corr(sales::DOUBLE, shipping_days::DOUBLE) END AS shipping_days, CASE WHEN isnan(corr(sales::DOUBLE, profit_margin::DOUBLE)) THEN NULL ELSE corr(sales::DOUBLE, profit_margin::DOUBLE) END AS profit_margin FROM p
UNION ALL
SELECT 'profit' AS measure, CASE WHEN isnan(corr(profit::DOUBLE, sales::DOUBLE)) THEN NULL ELSE corr(profit::DOUBLE, sales::DOUBLE) END AS sales, CASE WHEN isnan(corr(profit::DOUBLE, profit::DOUBLE)) THEN NULL ELSE corr(profit::DOUBLE, profit::DOUBLE) END AS profit, CASE WHEN isnan(corr(profit::DOUBLE, quantity::DOUBLE)) THEN NULL ELSE corr(profit::DOUBLE, quantity::DOUBLE) END AS quantity, CASE WHEN isnan(corr(profit::DOUBLE, discount::DOUBLE)) THEN NULL ELSE corr(profit::DOUBLE, discount::DOUBLE) END AS discount, CASE WHEN isnan(corr(profit::DOUBLE, shipping_days::DOUBLE)) THEN NULL ELSE corr(profit::DOUBLE, shipping_days::DOUBLE) END AS shipping_days, CASE WHEN isnan(corr(profit::DOUBLE, profit_margin::DOUBLE)) THEN NULL ELSE corr(profit::DOUBLE, profit_margin::DOUBLE) END AS profit_margin FROM p
UNION ALL
SELECT 'quantity' AS measure, CASE WHEN isnan(corr(quantity::DOUBLE, sales::DOUBLE)) THEN NULL ELSE corr(quantity::DOUBLE, sales::DOUBLE) END AS sales, CASE WHEN isnan(corr(quantity::DOUBLE, profit::DOUBLE)) THEN NULL ELSE corr(quantity::DOUBLE, profit::DOUBLE) END AS profit, CASE WHEN isnan(corr(quantity::DOUBLE, quantity::DOUBLE)) THEN NULL ELSE corr(quantity::DOUBLE, quantity::DOUBLE) END AS quantity, CASE WHEN isnan(corr(quantity::DOUBLE, discount::DOUBLE)) THEN NULL ELSE corr(quantity::DOUBLE, discount::DOUBLE) END AS discount, CASE WHEN isnan(corr(quantity::DOUBLE, shipping_days::DOUBLE)) THEN NULL ELSE corr(quantity::DOUBLE, shipping_days::DOUBLE) END AS shipping_days, CASE WHEN isnan(corr(quantity::DOUBLE, profit_margin::DOUBLE)) THEN NULL ELSE corr(quantity::DOUBLE, profit_margin::DOUBLE) END AS profit_margin FROM p
UNION ALL
SELECT 'discount' AS measure, CASE WHEN isnan(corr(discount::DOUBLE, sales::DOUBLE)) THEN NULL ELSE corr(discount::DOUBLE, sales::DOUBLE) END AS sales, CASE WHEN isnan(corr(discount::DOUBLE, profit::DOUBLE)) THEN NULL ELSE corr(discount::DOUBLE, profit::DOUBLE) END AS profit, CASE WHEN isnan(corr(discount::DOUBLE, quantity::DOUBLE)) THEN NULL ELSE corr(discount::DOUBLE, quantity::DOUBLE) END AS quantity, CASE WHEN isnan(corr(discount::DOUBLE, discount::DOUBLE)) THEN NULL ELSE corr(discount::DOUBLE, discount::DOUBLE) END AS discount, CASE WHEN isnan(corr(discount::DOUBLE, shipping_days::DOUBLE)) THEN NULL ELSE corr(discount::DOUBLE, shipping_days::DOUBLE) END AS shipping_days, CASE WHEN isnan(corr(discount::DOUBLE, profit_margin::DOUBLE)) THEN NULL ELSE corr(discount::DOUBLE, profit_margin::DOUBLE) END AS profit_margin FROM p
UNION ALL
SELECT 'shipping_days' AS measure, CASE WHEN isnan(corr(shipping_days::DOUBLE, sales::DOUBLE)) THEN NULL ELSE corr(shipping_days::DOUBLE, sales::DOUBLE) END AS sales, CASE WHEN isnan(corr(shipping_days::DOUBLE, profit::DOUBLE)) THEN NULL ELSE corr(shipping_days::DOUBLE, profit::DOUBLE) END AS profit, CASE WHEN isnan(corr(shipping_days::DOUBLE, quantity::DOUBLE)) THEN NULL ELSE corr(shipping_days::DOUBLE, quantity::DOUBLE) END AS quantity, CASE WHEN isnan(corr(shipping_days::DOUBLE, discount::DOUBLE)) THEN NULL ELSE corr(shipping_days::DOUBLE, discount::DOUBLE) END AS discount, CASE WHEN isnan(corr(shipping_days::DOUBLE, shipping_days::DOUBLE)) THEN NULL ELSE corr(shipping_days::DOUBLE, shipping_days::DOUBLE) END AS shipping_days, CASE WHEN isnan(corr(shipping_days::DOUBLE, profit_margin::DOUBLE)) THEN NULL ELSE corr(shipping_days::DOUBLE, profit_margin::DOUBLE) END AS profit_margin FROM p
UNION ALL
SELECT 'profit_margin' AS measure, CASE WHEN isnan(corr(profit_margin::DOUBLE, sales::DOUBLE)) THEN NULL ELSE corr(profit_margin::DOUBLE, sales::DOUBLE) END AS sales, CASE WHEN isnan(corr(profit_margin::DOUBLE, profit::DOUBLE)) THEN NULL ELSE corr(profit_margin::DOUBLE, profit::DOUBLE) END AS profit, CASE WHEN isnan(corr(profit_margin::DOUBLE, quantity::DOUBLE)) THEN NULL ELSE corr(profit_margin::DOUBLE, quantity::DOUBLE) END AS quantity, CASE WHEN isnan(corr(profit_margin::DOUBLE, discount::DOUBLE)) THEN NULL ELSE corr(profit_margin::DOUBLE, discount::DOUBLE) END AS discount, CASE WHEN isnan(corr(profit_margin::DOUBLE, shipping_days::DOUBLE)) THEN NULL ELSE corr(profit_margin::DOUBLE, shipping_days::DOUBLE) END AS shipping_days, CASE WHEN isnan(corr(profit_margin::DOUBLE, profit_margin::DOUBLE)) THEN NULL ELSE corr(profit_margin::DOUBLE, profit_margin::DOUBLE) END AS profit_margin FROM p
