WITH RECURSIVE vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id,
        list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
components AS (
    SELECT row_no, vec_id, unnest(range(64)) AS dimension, unnest(vector) AS x FROM vectors),
starts AS (
    SELECT row_no, (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INT AS cluster
    FROM vectors QUALIFY cluster < 16),
centroids AS (
    SELECT 0 AS round, cluster, dimension, x AS c FROM starts JOIN components USING (row_no)
    UNION ALL (
        WITH nearest AS (
            SELECT row_no, cluster FROM components JOIN centroids USING (dimension)
            GROUP BY row_no, cluster
            QUALIFY row_number() OVER (
                PARTITION BY row_no ORDER BY sum((x - c) * (x - c)), cluster) = 1),
        means AS (
            SELECT cluster, dimension, floor(sum(x) / count(*))::BIGINT AS mean
            FROM nearest JOIN components USING (row_no) GROUP BY ALL)
        SELECT round + 1, cluster, dimension, coalesce(mean, c)
        FROM centroids LEFT JOIN means USING (cluster, dimension) WHERE round < 3)),
members AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance,
        sha256(string_agg(c, ',' ORDER BY dimension)) AS centroid_sha256
    FROM components JOIN centroids USING (dimension) WHERE round = 3
    GROUP BY row_no, vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1)
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members
