WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 13) AS width
    FROM benchmark
),
item_windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS wording
    FROM item_words
    WHERE width > 0
),
doc_widths AS (
    SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
    FROM doc_words
),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS wording
    FROM doc_widths
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM doc_windows JOIN item_windows USING (wording)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(item_list, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
