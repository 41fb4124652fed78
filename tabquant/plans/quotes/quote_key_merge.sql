-- The first load (earliest loaded_at) of every (symbol, dt).
SELECT symbol, dt, open, high, low, close, volume, open_int, file_name,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, dt ORDER BY loaded_at) AS rn
      FROM daily_quotes)
WHERE rn = 1
