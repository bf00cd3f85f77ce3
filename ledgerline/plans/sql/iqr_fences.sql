-- uses: _prepared
SELECT 'sales' AS column_name, q1, q3, iqr::DECIMAL(18,7) AS iqr, lo AS lower_fence, hi AS upper_fence,
       (SELECT count(*) FROM u WHERE sales < lo) AS below, (SELECT count(*) FROM u WHERE sales > hi) AS above FROM sf
UNION ALL
SELECT 'profit', q1, q3, iqr::DECIMAL(18,7), lo, hi,
       (SELECT count(*) FROM u WHERE profit < lo), (SELECT count(*) FROM u WHERE profit > hi) FROM pf
