"""DuckDB reference queries that define the expected results of the corpus queries expressible in SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, found.vec_id, list_dot_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
), runs AS (
    SELECT doc_id, {'start': (min(place) - 1)::INTEGER, 'length': count(*)::INTEGER} AS run
    FROM (SELECT *, count_if(dropped) OVER (PARTITION BY doc_id ORDER BY place) AS n_gone FROM judged)
    WHERE NOT dropped
    GROUP BY doc_id, n_gone
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256,
    (SELECT coalesce(list(run ORDER BY run), []) FROM runs WHERE runs.doc_id = judged.doc_id) AS keep_runs
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]
    ) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM held one JOIN held other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source_id FROM sets
    UNION
    SELECT other_id, source_id FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(source_id) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id
FROM sets
"""

INFILLING_ROUND_TRIP_SQL = """
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
        [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, text, units, len(units) AS n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM hashed
), segments AS (
    SELECT *, coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM segments
"""

IMPORTANCE_RANKS_SQL = r"""
WITH worded AS (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
), features AS (
    SELECT doc_id, is_target, unnest([word, word || ' ' || next_word]) AS feature
    FROM (SELECT doc_id, is_target, unnest(words) AS word, unnest(words[2:]) AS next_word FROM worded)
), hashed AS (
    -- CRC-32, one bit at a time.
    SELECT feature, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(encode(feature)::BIT, xor(i, 7)::INTEGER)::BIGINT FOR i IN range(8 * strlen(feature))],
        lambda crc, fed: xor(crc >> 1, xor(crc & 1, fed) * 3988292384)
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features WHERE feature IS NOT NULL)
), counted AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM features JOIN hashed USING (feature)
    GROUP BY bucket
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 1e4) / ((s + 1) * (sum(t) OVER () + 1e4))))::BIGINT AS gain
    FROM counted
), weighed AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM features JOIN hashed USING (feature) JOIN gains USING (bucket)
    GROUP BY doc_id
), scored AS (
    SELECT doc_id, len(words) >= 20 AS is_eligible, coalesce(n_features, 0) AS n_features,
        coalesce(weight, 0) AS weight,
        floor(-1000 * ln(-ln((('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 5e-1) / 4294967296)))::BIGINT AS noise
    FROM worded LEFT JOIN weighed USING (doc_id)
    WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY is_eligible ORDER BY weight + noise DESC, doc_id) AS place,
        25 * count(*) OVER (PARTITION BY is_eligible) // 100 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, weight + noise AS score,
    CASE WHEN is_eligible AND place <= n_drawn THEN place END AS rank
FROM placed
"""

REPEATED_SUBSTRINGS_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT doc_id, place, bytes[place:place + 49] AS string
    FROM (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts)
), repeats AS (
    SELECT doc_id, place, string[1:1] AS byte,
        octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, coalesce(place - max(place) FILTER (is_repeat) OVER (PARTITION BY doc_id ORDER BY place) < 50, false)
        AS is_removed
    FROM repeats
), runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
