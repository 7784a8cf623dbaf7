WITH brands AS (
    SELECT
        week_start, split_part(category_code, '.', 1) AS department, brand,
        count(*) AS purchases, round(sum(amount), 2) AS revenue
    FROM {stored(silver_events)}
    WHERE event_type = 'purchase'
    GROUP BY ALL
),
shares AS (
    SELECT *, purchases / sum(purchases) OVER (PARTITION BY week_start, department)
        AS purchase_share
    FROM brands
)
SELECT *, (
    SELECT sum(CASE WHEN earlier.brand = shares.brand THEN earlier.purchase_share ELSE 0 END)
    FROM shares AS earlier
    WHERE earlier.week_start = shares.week_start - 7 AND earlier.department = shares.department
) AS previous_share
FROM shares
