"""DuckDB SQL for the model-independent columns of the predefined corpus queries."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

TEXT_METRICS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD}) AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place:place + 4]) AS occurrences
    FROM split, unnest(range(1, len(words) - 3)) AS places(place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM windows, range(5) AS steps(step) WHERE occurrences > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

WORD_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(list_append(regexp_extract_all({_LOWER}, {_WORD}), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER}, {_BARE_WORD}) AS words,
        least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - size + 2)) AS places(place) WHERE size > 0
), split AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, {_BARE_WORD}) AS words FROM documents
), phrases AS (
    SELECT doc_id, size, place, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM split, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) - size + 2)) AS places(place)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS found
    FROM phrases JOIN windows USING (size, phrase), unnest(range(place, place + size)) AS covered(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
