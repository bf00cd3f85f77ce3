-- uses: _star
SELECT row_number() OVER (ORDER BY first_batch, ship_mode)::BIGINT AS ship_mode_key, ship_mode
FROM (SELECT ship_mode, min(batch_id) AS first_batch FROM valid GROUP BY 1)
