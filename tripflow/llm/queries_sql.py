"""Brute-force DuckDB reference queries for the ``tripflow.llm.queries`` expressible in SQL."""

# Lowercase only A-Z; ``lower`` may also change non-ASCII characters.
_FOLDED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BETWEEN_SPACES = rf"regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+')"
_BETWEEN_MARKS = rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# Computes connected ``components`` from ``links``, which lists each edge (a, b) in both directions.
_COMPONENTS = """reached(a, b) AS (
    SELECT a, a FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
), components AS (SELECT a, min(b) AS smallest FROM reached GROUP BY a)"""

REPEATED_STRINGS = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
), bytes AS (
    SELECT doc_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(digits, '..') AS pairs FROM texts)
), strings AS (
    SELECT *, string_agg(pair, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS string
    FROM bytes
), judged AS (
    SELECT doc_id, place, pair, length(string) = 200
           AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM judged
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(pair, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE sound AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b FROM sound one JOIN sound other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), {_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
       coalesce(smallest, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON components.a = vec_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_BETWEEN_MARKS} AS words FROM documents
), windows AS MATERIALIZED (
    SELECT DISTINCT item_id, least(len(words), 10) AS n, unnest(
        [array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))]
    ) AS phrase
    FROM (SELECT item_id, {_BETWEEN_MARKS} AS words FROM benchmark) WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)])
               AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
          FROM phrases JOIN windows USING (n, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(listed) AS n, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, {_BETWEEN_SPACES} AS listed FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY a, b)
    JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 75 * (one.size + other.size - shared)
), {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON a = doc_id
"""
