-- Keyed events after the rule for missing prices, with the exact median standing in for any.
WITH keyed AS (SELECT * EXCLUDE (raw) FROM {keyed($source)}),
policy AS (
    SELECT
        count(*) FILTER (price IS NULL) * 20 >= count(*) AS fills,
        quantile_disc(price, 0.5) FILTER (NOT isnan(price)) AS median
    FROM keyed
)
SELECT keyed.* REPLACE (
    CASE WHEN fills AND coalesce(isnan(price), true) THEN coalesce(median, price) ELSE price END
        AS price
)
FROM keyed, policy
WHERE fills OR price IS NOT NULL
