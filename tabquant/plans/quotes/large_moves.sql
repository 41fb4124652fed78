-- Quotes whose close differs from the open by more than 2, compared exactly at four decimals.
SELECT symbol, dt, open, high, low, close, volume
FROM daily_quotes
WHERE abs(CAST(close AS DECIMAL(18,4)) - CAST(open AS DECIMAL(18,4))) > 2
