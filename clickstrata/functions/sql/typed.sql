-- Raw text events with their types, and their text in the struct "raw".
SELECT * REPLACE (
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}( UTC)?')
        AND event_time >= '0001'
        THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') END AS event_time,
    nullif(event_type, '') AS event_type,
    try_cast(regexp_extract(product_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
    try_cast(regexp_extract(category_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS category_id,
    nullif(category_code, '') AS category_code,
    nullif(brand, '') AS brand,
    try_cast(regexp_extract(
        price, '^ *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *$', 1
    ) AS DOUBLE) AS price,
    try_cast(regexp_extract(user_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS user_id,
    nullif(user_session, '') AS user_session
), source AS raw
FROM $source AS source
