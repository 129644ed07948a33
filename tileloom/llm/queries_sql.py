"""DuckDB SQL reference implementations of selected queries, for validating results on small tables."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = r"""
WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, size, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS s
    FROM (SELECT *, least(len(w), 13) AS size FROM words WHERE doc_id IS NULL AND len(w) > 0)
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS place,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS s
    FROM words JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT *, unnest(range(place, place + size)) AS word FROM stretches JOIN windows USING (size, s))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
WINDOW same AS (PARTITION BY content)
"""

_ASSIGNMENT_CTE = """members{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids{0} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_CENTROID_UPDATE_CTE = """centroids{1} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, c)::BIGINT AS c
    FROM centroids{0} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS n
        FROM members{0} JOIN components USING (vec_id) GROUP BY cluster, place
    ) USING (cluster, place)
)"""

EMBEDDING_CLUSTERS = f"""
WITH components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids0 AS MATERIALIZED (
    SELECT (dense_rank() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster, place, x AS c
    FROM components QUALIFY cluster < 8
), {", ".join(f"{_ASSIGNMENT_CTE}, {_CENTROID_UPDATE_CTE}".format(iteration, iteration + 1) for iteration in range(10))}, {_ASSIGNMENT_CTE.format(10)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members10 JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256 FROM centroids10 GROUP BY cluster
) USING (cluster)
"""

INFILLED_TEXTS = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || sha256('1:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        '<P>' || left(whole, a) AS p, '<S>' || substr(whole, b + 1) AS s, '<M>' || substr(whole, a + 1, b - a) AS m,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
