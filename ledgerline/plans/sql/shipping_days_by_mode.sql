-- uses: _prepared
SELECT ship_mode, avg(shipping_days) AS avg_shipping_days FROM p WHERE ship_mode IS NOT NULL GROUP BY 1
