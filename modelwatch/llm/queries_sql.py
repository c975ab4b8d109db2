"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

SHINGLE_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id, 2 * common = one.n_shingles + other.n_shingles AS equal
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    coalesce((SELECT min(other_id) FROM links WHERE links.doc_id = sizes.doc_id AND equal), doc_id)
        AS representative_id
FROM sizes
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# DuckDB has no CRC-32 function, so compute it bit by bit, least significant bit of each byte first.
_CRC32_OF_WORD = """xor(4294967295, list_reduce(
        list_prepend(4294967295, [
            (('0x' || hex(word)[bit // 8 * 2 + 1 : bit // 8 * 2 + 2])::BIGINT >> (bit % 8)) & 1
            FOR bit IN range(8 * strlen(word))]),
        lambda crc, one: xor(crc >> 1, 3988292384 * xor(crc & 1, one))))"""

BENCHMARK_RESAMPLE = rf"""
WITH words AS (
    SELECT doc_id, in_target,
        unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (
        SELECT doc_id, false AS in_target, text FROM documents
        UNION ALL SELECT NULL, true, text FROM benchmark)
), hashed AS (
    FROM words JOIN (SELECT word, {_CRC32_OF_WORD} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words))
        USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE))) AS gain
    FROM (
        SELECT bucket, count(*) FILTER (NOT in_target) AS s, count(*) FILTER (in_target) AS t
        FROM hashed GROUP BY ALL)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN hashed USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scored WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
FROM scored LEFT JOIN drawn USING (doc_id)
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (
        SELECT lang, unnest(flatten([
            [array_to_string(words[place : place + size - 1], ' ')
                FOR place IN range(1, len(words) - size + 2)]
            FOR size IN range(1, 6)])) AS phrase
        FROM pieces)
    GROUP BY lang, phrase HAVING a >= 100
), cuts AS (
    SELECT whole.lang, whole.phrase, whole.a, head.a AS l, tail.a AS r, n, k,
        (1000 * whole.a::HUGEINT * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) sizes ON sizes.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, a, unnest(flatten([
        [array_to_string(words[place : place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]
        FOR size IN range(2, len(words))])) AS phrase
    FROM frequent
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts ANTI JOIN inside ON inside.lang = cuts.lang AND inside.phrase = cuts.phrase AND inside.a >= cuts.a
QUALIFY rank <= 2000
"""
