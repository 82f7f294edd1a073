"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_FOLDED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NGRAM_JACCARD_JOIN_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_FOLDED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))])
        AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON id = one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(id) AS component_id
FROM reached GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS wording
    FROM placed
),
judged AS (
    SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY wording) AS repeats
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

_FINITE = "len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"

EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_FINITE} AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
),
reached(vec_id, id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links ON id = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(id) AS component_id, vec_id = min(id) AS kept
FROM reached GROUP BY vec_id
"""

TOP_K_SEARCH_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings WHERE {_FINITE}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
    AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
