"""DuckDB SQL stating what the edge jobs return (tables as views)."""

DISTINCT_EDGES_SQL = """
SELECT src, dst, count(*)::BIGINT AS copies FROM edges GROUP BY src, dst
"""

EDGE_VALIDATION_SQL = """
SELECT src, dst, count(*)::BIGINT AS copies,
       CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end'
            WHEN src = dst THEN 'loop' ELSE 'ok' END AS status
FROM edges GROUP BY src, dst
"""

EDGE_DIRECTION_LABELS_SQL = """
SELECT DISTINCT src, dst, CASE WHEN src < dst THEN 1 ELSE 0 END AS label FROM edges
"""

EDGE_SENTENCES_SQL = """
SELECT src, dst, [src::VARCHAR, dst::VARCHAR] AS text
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT src, dst, CASE WHEN src < dst THEN 1 ELSE 0 END AS label,
       CASE WHEN ('0x' || substr(md5('12345:' || coalesce(src::VARCHAR, '') || ':'
                  || coalesce(dst::VARCHAR, '')), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS part
FROM (SELECT DISTINCT src, dst FROM edges)
"""

ID_INDEX_MAP_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM edges),
s AS (SELECT 'src' AS col, src AS id, count(*) AS pairs FROM p WHERE src IS NOT NULL GROUP BY src
      UNION ALL
      SELECT 'dst' AS col, dst AS id, count(*) AS pairs FROM p WHERE dst IS NOT NULL GROUP BY dst)
SELECT col, id, pairs::BIGINT AS pairs,
       (row_number() OVER (PARTITION BY col ORDER BY pairs DESC, id::VARCHAR) - 1)::DOUBLE AS idx
FROM s
"""

INDEX_IDS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM edges),
s AS (SELECT src AS id, (row_number() OVER (ORDER BY count(*) DESC, src::VARCHAR) - 1)::DOUBLE AS idx
      FROM p WHERE src IS NOT NULL GROUP BY src),
d AS (SELECT dst AS id, (row_number() OVER (ORDER BY count(*) DESC, dst::VARCHAR) - 1)::DOUBLE AS idx
      FROM p WHERE dst IS NOT NULL GROUP BY dst)
SELECT p.src, p.dst,
       coalesce(s.idx, (SELECT count(*) FROM s))::DOUBLE AS src_indexed,
       coalesce(d.idx, (SELECT count(*) FROM d))::DOUBLE AS dst_indexed,
       [coalesce(s.idx, (SELECT count(*) FROM s))::DOUBLE,
        coalesce(d.idx, (SELECT count(*) FROM d))::DOUBLE] AS features
FROM p LEFT JOIN s ON p.src = s.id LEFT JOIN d ON p.dst = d.id
"""

EDGE_EMBEDDINGS_SQL = """
WITH nv AS (SELECT node_id, vector FROM node_vectors WHERE vector IS NOT NULL)
SELECT e.src, e.dst,
       list_transform(range(5), lambda i: (coalesce(a.vector[i + 1], 0.0) + coalesce(b.vector[i + 1], 0.0)) / 2.0)
         AS result
FROM edges e LEFT JOIN nv a ON e.src = a.node_id LEFT JOIN nv b ON e.dst = b.node_id
WHERE e.src IS NOT NULL AND e.dst IS NOT NULL
"""

EDGE_VECTOR_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY result DESC, src, dst)::BIGINT AS rank, src, dst, result
FROM ({EDGE_EMBEDDINGS_SQL})
"""

EDGE_VECTOR_TOP_K_SQL = f"""
SELECT rank::INTEGER AS rank, src, dst, result FROM ({EDGE_VECTOR_SORT_SQL}) WHERE rank <= 20
"""

_FRIENDS = """known AS (SELECT DISTINCT id FROM users),
friends AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst AND src IN (FROM known) AND dst IN (FROM known)),
mutual AS (SELECT f.src, f.dst FROM friends f JOIN friends g ON f.src = g.dst AND f.dst = g.src)"""

USER_FRIEND_COUNTS_SQL = f"""WITH {_FRIENDS}
SELECT id, min(name) AS name,
       (SELECT count(*) FROM friends WHERE src = id) AS friends_out,
       (SELECT count(*) FROM friends WHERE dst = id) AS friends_in,
       (SELECT count(*) FROM mutual WHERE src = id) AS mutual
FROM users GROUP BY id"""

FRIEND_GROUPS_SQL = f"""WITH RECURSIVE {_FRIENDS},
reached AS (SELECT id, id AS other FROM known UNION SELECT r.id, m.dst FROM reached r JOIN mutual m ON m.src = r.other)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id"""
