WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text FROM documents
),
split AS MATERIALIZED (
    SELECT
        *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
),
positions AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS at_word FROM split),
windows AS (
    SELECT n, at_word, list(word) OVER (PARTITION BY n ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM positions
    QUALIFY len(eight) = 8
),
repeats AS (
    SELECT n, count(DISTINCT at_word + shift) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY n, eight) > 1), range(8) AS shifts (shift)
    GROUP BY n
),
word_counts AS (
    SELECT n, count(*) FILTER (word = before) AS n_stutter, count(*) FILTER (NOT regexp_matches(word, '\pL')) AS n_letterless
    FROM (SELECT *, lag(word) OVER (PARTITION BY n ORDER BY at_word) AS before FROM positions)
    GROUP BY n
),
judged AS (
    SELECT
        doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
        n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
        100 * n_symbols > 10 * n_words
        OR (n_dup_lines >= 5 AND 100 * n_dup_lines > 30 * len(lines))
        OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
        OR 100 * n_letterless > 30 * n_words
        OR len(regexp_extract_all(text, '[A-Z]')) > len(regexp_extract_all(text, '[a-z]'))
        OR 100 * n_stutter > 20 * n_words
        OR len(lines) >= 5 AND (
            100 * len(list_filter(lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*([-*] |[•‣◦])'))) > 90 * len(lines)
            OR 100 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) > 30 * len(lines)
        ) AS other_failed
    FROM split LEFT JOIN repeats USING (n) LEFT JOIN word_counts USING (n)
)
SELECT * EXCLUDE (other_failed), NOT (base_failed OR other_failed) AS kept FROM judged
