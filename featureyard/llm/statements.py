"""DuckDB SQL reference implementations of the corpus jobs, used by tests to verify job output."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.components, v.components), lambda p: p[1] * p[2])), 0)::BIGINT
            AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

TEXT_STATISTICS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')))
            AS phrase
    FROM (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.phrase = b.phrase AND a.doc_id <> b.doc_id
        GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached(doc_id, relative_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = relative_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(relative_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
        unnest(list_transform(range(1, len(words) - 11), lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM texts
), starts AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM places
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), judged AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM judged
"""

INFILLING_TEXTS = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
        list_transform(range(4), lambda i: ('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT) AS draws
    FROM documents
), cuts AS (
    SELECT *, len(units) AS n, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS a,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS b,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(units[1:a], ''), '') AS prefix,
        coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(units[b + 1:n], ''), '') AS suffix
    FROM cuts
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        ELSE concat('<S>', suffix, '<P>', prefix, '<M>', middle) END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS same_label,
        coalesce(list_sum(list_transform(list_zip(a.components, v.components), lambda p: p[1] * p[2])), 0)::BIGINT
            AS score
    FROM vectors a JOIN vectors v ON a.vec_id <> v.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""
