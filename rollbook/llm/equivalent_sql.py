"""Brute-force DuckDB SQL reference implementations of selected corpus jobs."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asking.vec_id AS query_id, stored.vec_id,
           coalesce(list_sum(list_transform(
               list_zip(asking.vector, stored.vector), lambda pair: pair[1] * pair[2]
           )), 0)::BIGINT AS score
    FROM vectors asking JOIN vectors stored ON asking.vec_id <> stored.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), held AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda at_word: words[at_word:at_word + 3]
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM held GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM held one JOIN held other USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 85 * (one.size + other.size - common)
), reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = found
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(found) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

FORMATTED_CHATS = r"""
WITH logged AS (
    SELECT DISTINCT conv_id, turn, [coalesce(role, 'unknown'), coalesce(text, '')] AS raw
    FROM conversations WHERE conv_id IS NOT NULL
), turns AS (
    SELECT *,
           [regexp_replace(part, '<(\|im_(start|end)\|>)', '%3C\1', 'g') FOR part IN raw] AS safe,
           replace(safe[1], chr(10), '%0A') AS role, safe[2] AS text
    FROM logged
), placed AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
           row_number() OVER in_order AS place,
           sum(length(role) + length(text) + 24) OVER in_order AS ends_at
    FROM turns
    WINDOW in_order AS (
        PARTITION BY conv_id
        ORDER BY turn NULLS LAST, md5(concat_ws(':', length(raw[1]), raw[1], raw[2])))
), whole AS (
    SELECT conv_id, list(raw ORDER BY place) AS said, bool_or(raw <> [role, text]) AS escaped,
           string_agg(rendered, '' ORDER BY place) AS text,
           list({'start': (ends_at - length(text) - 11)::INT, 'length': (length(text) + 10)::INT}
                ORDER BY place) FILTER (role = 'assistant') AS spans
    FROM placed GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, 0 AS part, len(said)::INT AS n_turns, count(*) AS copies, text,
       coalesce(spans, []) AS trained_spans, escaped
FROM whole
WHERE said NOT IN (
    SELECT unnest(list_transform(range(1, len(said)), lambda n: said[1:n])) FROM whole)
GROUP BY said, text, spans, escaped
"""

# 3988292384 is the reflected CRC-32 polynomial. The initial value and final XOR are 0xFFFFFFFF.
IMPORTANCE_SAMPLE = r"""
WITH said AS (
    SELECT doc_id, in_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS in_target, text FROM documents
          UNION ALL SELECT NULL, true, text FROM benchmark)
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(encode(word)::BIT, xor(place, 7)::INT)::BIGINT
            FOR place IN range(8 * strlen(word))],
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM said)
), counts AS (
    SELECT bucket, count(*) FILTER (in_target) AS t, count(*) FILTER (NOT in_target) AS s
    FROM said JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS words, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM said JOIN hashed USING (word) JOIN gains USING (bucket) GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(words, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
"""
