WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM twins, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, body, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '(?i)\b(clown|disgusting|dumb|idiot|imbecile|loser|moron'
               || '|pathetic|scum|stupid|trash|worthless)s?\b')) AS n_insults
    FROM split LEFT JOIN repeats USING (doc_id)
), tested AS (
    SELECT * EXCLUDE (body), unnest(range(16)) AS bit, unnest([
        'too_short', 'repeated_phrases', 'many_symbols', 'few_letters', 'odd_word_length',
        'shouting', 'placeholder_text', 'broken_encoding', 'too_long', 'repeated_lines',
        'many_digits', 'mostly_bullets', 'trailing_off', 'unfinished_lines', 'abusive',
        'any_insult'
    ]) AS rule, unnest([
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        100 * n_symbols > 10 * n_words,
        100 * len(regexp_extract_all(body, '\p{L}[^\x20\x09-\x0D]*')) < 80 * n_words,
        word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
        100 * len(regexp_extract_all(body, '\p{Lu}')) > 50 * word_chars,
        contains(lower(body), 'lorem ipsum'),
        100 * len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) > word_chars,
        n_words > 100000,
        100 * n_dup_lines > 30 * n_lines,
        100 * len(regexp_extract_all(body, '[0-9]')) > 20 * word_chars,
        100 * len(regexp_extract_all(body, '(?m)^[ \t]*[-*•] ')) > 90 * n_lines,
        100 * len(regexp_extract_all(body, '(?m)(\.\.\.|…)[ \t\r]*$')) > 30 * n_lines,
        100 * len(regexp_extract_all(body, '(?m)[.!?"''”。！？][ \t\r]*$')) < 12 * n_lines,
        n_insults > 1 AND 200 * n_insults > n_words,
        n_insults > 0
    ]) AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       bool_or(failed AND bit < 2) AS base_failed,
       NOT bool_or(failed AND bit < 8)
           AND count_if(failed AND bit BETWEEN 8 AND 14) <= 1 AS kept,
       2 AS policy_version,
       sum(failed::BIGINT << bit)::BIGINT AS failed_bits,
       coalesce(string_agg(rule, ',' ORDER BY bit) FILTER (failed), '') AS failed_rules
FROM tested
GROUP BY doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
