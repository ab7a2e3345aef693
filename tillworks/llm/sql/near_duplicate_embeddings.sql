WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector)
    WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.9
),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reach JOIN links ON reached = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = component_id AS kept
FROM reach
GROUP BY vec_id
