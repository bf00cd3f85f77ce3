-- uses: _prepared
SELECT 'count' AS statistic, round_even(count(sales)::DOUBLE, 2) AS sales, round_even(count(profit)::DOUBLE, 2) AS profit, round_even(count(quantity)::DOUBLE, 2) AS quantity, round_even(count(discount)::DOUBLE, 2) AS discount, round_even(count(shipping_days)::DOUBLE, 2) AS shipping_days, round_even(count(profit_margin)::DOUBLE, 2) AS profit_margin FROM p
UNION ALL
SELECT 'mean' AS statistic, round_even(avg(sales::DOUBLE), 2) AS sales, round_even(avg(profit::DOUBLE), 2) AS profit, round_even(avg(quantity::DOUBLE), 2) AS quantity, round_even(avg(discount::DOUBLE), 2) AS discount, round_even(avg(shipping_days::DOUBLE), 2) AS shipping_days, round_even(avg(profit_margin::DOUBLE), 2) AS profit_margin FROM p
UNION ALL
SELECT 'std' AS statistic, round_even(stddev_samp(sales::DOUBLE), 2) AS sales, round_even(stddev_samp(profit::DOUBLE), 2) AS profit, round_even(stddev_samp(quantity::DOUBLE), 2) AS quantity, round_even(stddev_samp(discount::DOUBLE), 2) AS discount, round_even(stddev_samp(shipping_days::DOUBLE), 2) AS shipping_days, round_even(stddev_samp(profit_margin::DOUBLE), 2) AS profit_margin FROM p
UNION ALL
SELECT 'min' AS statistic, round_even(min(sales)::DOUBLE, 2) AS sales, round_even(min(profit)::DOUBLE, 2) AS profit, round_even(min(quantity)::DOUBLE, 2) AS quantity, round_even(min(discount)::DOUBLE, 2) AS discount, round_even(min(shipping_days)::DOUBLE, 2) AS shipping_days, round_even(min(profit_margin)::DOUBLE, 2) AS profit_margin FROM p
UNION ALL
SELECT '25%' AS statistic, round_even(quantile_cont(sales::DOUBLE, 0.25), 2) AS sales, round_even(quantile_cont(profit::DOUBLE, 0.25), 2) AS profit, round_even(quantile_cont(quantity::DOUBLE, 0.25), 2) AS quantity, round_even(quantile_cont(discount::DOUBLE, 0.25), 2) AS discount, round_even(quantile_cont(shipping_days::DOUBLE, 0.25), 2) AS shipping_days, round_even(quantile_cont(profit_margin::DOUBLE, 0.25), 2) AS profit_margin FROM p
UNION ALL
SELECT '50%' AS statistic, round_even(quantile_cont(sales::DOUBLE, 0.5), 2) AS sales, round_even(quantile_cont(profit::DOUBLE, 0.5), 2) AS profit, round_even(quantile_cont(quantity::DOUBLE, 0.5), 2) AS quantity, round_even(quantile_cont(discount::DOUBLE, 0.5), 2) AS discount, round_even(quantile_cont(shipping_days::DOUBLE, 0.5), 2) AS shipping_days, round_even(quantile_cont(profit_margin::DOUBLE, 0.5), 2) AS profit_margin FROM p
UNION ALL
SELECT '75%' AS statistic, round_even(quantile_cont(sales::DOUBLE, 0.75), 2) AS sales, round_even(quantile_cont(profit::DOUBLE, 0.75), 2) AS profit, round_even(quantile_cont(quantity::DOUBLE, 0.75), 2) AS quantity, round_even(quantile_cont(discount::DOUBLE, 0.75), 2) AS discount, round_even(quantile_cont(shipping_days::DOUBLE, 0.75), 2) AS shipping_days, round_even(quantile_cont(profit_margin::DOUBLE, 0.75), 2) AS profit_margin FROM p
UNION ALL
SELECT 'max' AS statistic, round_even(max(sales)::DOUBLE, 2) AS sales, round_even(max(profit)::DOUBLE, 2) AS profit, round_even(max(quantity)::DOUBLE, 2) AS quantity, round_even(max(discount)::DOUBLE, 2) AS discount, round_even(max(shipping_days)::DOUBLE, 2) AS shipping_days, round_even(max(profit_margin)::DOUBLE, 2) AS profit_margin FROM p
