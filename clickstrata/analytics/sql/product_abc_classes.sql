WITH products AS (
    SELECT product_id, round(sum(amount), 2) AS revenue, (revenue * 100)::HUGEINT AS cents
    FROM {stored(silver_events)}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(cents) OVER best AS so_far,
        sum(cents) OVER () AS total
    FROM products
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id, revenue, place, so_far / total AS cumulative_share,
    CASE
        WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
