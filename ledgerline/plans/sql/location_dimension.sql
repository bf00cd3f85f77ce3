-- uses: _star
SELECT row_number() OVER (ORDER BY first_batch, city, state, postal_code, region, country)::BIGINT
         AS location_key, city, state, postal_code, region, country
FROM (SELECT city, state, postal_code, region, country, min(batch_id) AS first_batch
      FROM valid GROUP BY 1, 2, 3, 4, 5)
