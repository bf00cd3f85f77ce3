-- uses: _star
SELECT category, sub_category, count(*) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines,
       (count(*) FILTER (WHERE profit < 0))::DOUBLE / count(*) AS loss_share,
       round((avg(discount) FILTER (WHERE profit < 0))::DECIMAL(38,10), 3)::DOUBLE AS avg_discount_loss,
       round((avg(discount) FILTER (WHERE profit >= 0))::DECIMAL(38,10), 3)::DOUBLE AS avg_discount_other
FROM f GROUP BY 1, 2
