-- Keys whose loads disagree on the close: first and latest loaded close, loads, days apart.
SELECT symbol, dt,
       arg_min(close, loaded_at) AS first_close,
       arg_max(close, loaded_at) AS latest_close,
       count(DISTINCT loaded_at) AS n_loads,
       (epoch(max(loaded_at)) - epoch(min(loaded_at))) / 86400.0 AS days_between
FROM daily_quotes
GROUP BY symbol, dt
HAVING min(close) < max(close)
