"""DuckDB reference SQL for validating the results of the corpus queries."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _LOWER.format("coalesce(text, '')")

# Connected components: label each `id` in `items` with the smallest id reachable via `links` (a, b).
_COMPONENTS = """
    reached(id, other) AS (
        SELECT id, id FROM items UNION SELECT id, b FROM reached JOIN links ON other = a
    ), components AS (
        SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
        FROM reached GROUP BY id
    )
"""

NGRAM_JACCARD_JOIN_SQL = rf"""
    WITH RECURSIVE items AS (
        SELECT doc_id AS id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS i FROM items
    ), shingles AS (
        SELECT DISTINCT id, string_agg(word, ' ') OVER (
            PARTITION BY id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM placed QUALIFY i <= greatest(n - 4, 0)
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles
    ), links AS (
        SELECT x.id AS a, y.id AS b
        FROM sized x JOIN sized y USING (shingle) WHERE x.id <> y.id
        GROUP BY x.id, y.id, x.size, y.size
        HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
    ), {_COMPONENTS}
    SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, n_links
    FROM components LEFT JOIN (SELECT DISTINCT id, size FROM sized) USING (id)
"""

_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_DECONTAMINATION_SQL = f"""
    WITH docs AS (
        SELECT doc_id, {_WORDS} AS words FROM documents
    ), windows AS (
        SELECT item_id, words[i : i + 12] AS passage
        FROM (SELECT item_id, {_WORDS} AS words FROM benchmark),
             unnest(generate_series(1, greatest(len(words) - 12, 1))) AS starts(i)
        WHERE len(words) > 0
    ), ahead AS (
        SELECT doc_id, i, list(word) OVER (
            PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM docs)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
        FROM (SELECT doc_id, i, n, next_words[1 : n] AS passage
              FROM ahead JOIN (SELECT DISTINCT len(passage) AS n FROM windows)
                         ON n <= len(next_words))
        JOIN windows USING (passage)
    )
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""

EMBEDDING_NEAR_DEDUP_SQL = f"""
    WITH RECURSIVE items AS (
        SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
    ), usable AS MATERIALIZED (
        FROM items
        WHERE len([c FOR c IN v IF isfinite(c)]) = len(v) AND len([c FOR c IN v IF c <> 0]) > 0
    ), links AS (
        SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
        WHERE x.id <> y.id
          AND CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.93 END
    ), {_COMPONENTS}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""
