"""What some corpus jobs return, stated a second time as plain DuckDB SQL. The tests compare the two.

These take no shortcuts, so they suit small tables only, and they expect each row to have an id of its own.
"""


def crc32(text: str) -> str:
    """SQL for the CRC-32 of a text's UTF-8 bytes, bit by bit, since DuckDB has no such function."""
    data = f"[('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(encode({text})), '..')]"
    shifted = "list_reduce(range(8), lambda bits, _: xor(bits >> 1, (bits & 1) * 3988292384), xor(checksum, byte))"
    return f"xor(list_reduce({data}, lambda checksum, byte: {shifted}, 4294967295), 4294967295)"


REPEATED_PASSAGES = """
WITH bytes AS (
    SELECT doc_id, unnest(digits) AS byte, generate_subscripts(digits, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)),
windows AS (
    SELECT *, string_agg(byte, '') OVER ahead AS content FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS begins FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (begins) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, words[place : place + 3] AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS place FROM texts WHERE len(words) > 0)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
degrees AS (SELECT vec_id, count(other) AS n_links FROM embeddings LEFT JOIN links ON one = vec_id GROUP BY vec_id),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT other, origin FROM reached JOIN links ON one = vec_id)
SELECT vec_id, n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM degrees JOIN reached USING (vec_id) GROUP BY vec_id, n_links
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(coalesce(lowered, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
places AS (SELECT doc_id, item_id, words, unnest(generate_series(1, len(words))) AS place FROM texts),
phrases AS (
    SELECT item_id::VARCHAR AS item, words[place : place + 9] AS phrase FROM places
    WHERE item_id IS NOT NULL AND place <= greatest(len(words) - 9, 1)),
stretches AS (
    SELECT doc_id, place, words[place : place + size - 1] AS phrase
    FROM places JOIN (SELECT DISTINCT len(phrase) AS size FROM phrases) ON size <= len(words) - place + 1
    WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS hit FROM stretches JOIN phrases USING (phrase))
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

TEXT_LIKELIHOODS = rf"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || [''] AS words, {crc32("doc_id::TEXT")} % 5 = 1 AS held_out
    FROM documents),
tokens AS (
    SELECT *, lag(word, 1, '') OVER text AS previous, if(place > 1, lag(word, 2, '') OVER text, NULL) AS earlier
    FROM (SELECT doc_id, held_out, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT *, (SELECT count(DISTINCT word) FROM tokens WHERE NOT held_out) AS vocabulary,
        count(*) FILTER (NOT held_out) OVER () AS train_tokens,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY word) AS singles,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY previous) AS after_one,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY previous, word) AS pairs,
        count(earlier) FILTER (NOT held_out) OVER (PARTITION BY earlier, previous) AS after_two,
        count(earlier) FILTER (NOT held_out) OVER (PARTITION BY earlier, previous, word) AS triples
    FROM tokens),
smoothed AS (
    SELECT *, (singles + 0.5::DOUBLE) / (train_tokens + 0.5::DOUBLE * (vocabulary + 1)) AS alone,
        5 * greatest(after_one, 1) ** 0.75 AS reserve_one, 5 * greatest(after_two, 1) ** 0.75 AS reserve_two,
        (pairs + reserve_one * alone) / (after_one + reserve_one) AS given_one,
        (triples + reserve_two * given_one) / (after_two + reserve_two) AS given_two
    FROM counted)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (singles > 0) AS n_known, train_tokens,
    sum(log10(alone)) AS base_score, sum(log10(given_two)) AS score, 10 ** (-score / n_tokens) AS perplexity
FROM smoothed GROUP BY doc_id, held_out, train_tokens
"""

BENCHMARK_MATCHES = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
uses AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL),
lengths AS (
    SELECT doc_id, 25 + 75 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS relative_length
    FROM uses GROUP BY doc_id),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM uses GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * relative_length)))::BIGINT AS score
    FROM (SELECT item_id, term FROM terms WHERE item_id IS NOT NULL)
    JOIN weights USING (term) JOIN uses USING (term) JOIN lengths USING (doc_id) GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

WORD_VARIANTS = r"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+')) AS word
        FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5),
shortened AS (
    SELECT word, place, substr(word, 1, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)),
pairs AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened),
near AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM pairs JOIN words ON words.word = other GROUP BY pairs.word),
forms AS (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)),
roots(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM roots JOIN forms ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
