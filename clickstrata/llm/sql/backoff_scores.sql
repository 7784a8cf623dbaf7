WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM split
), grams AS (
    SELECT *, lag(w3) OVER onward AS w2, lag(w3, 2) OVER onward AS w1
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc_id) AS c1,
           count(w2) OVER (PARTITION BY w2, w3)
               - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3)
               - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, least(place, 3) AS possible, sign(c1) + sign(c2) + sign(c3) AS known,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER onward
                WHEN c2 > 0 THEN c2 / lag(c1) OVER onward
                ELSE greatest(c1, 1) / c0 END AS share
    FROM elsewhere WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(share) AS n_words,
       count(*) FILTER (known < possible) AS n_backed_off,
       count(*) FILTER (known = 0) AS n_unseen,
       coalesce(sum(log10(share) + (possible - known) * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
