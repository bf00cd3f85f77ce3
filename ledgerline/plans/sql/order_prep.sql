-- uses: _prepared
SELECT * FROM p
