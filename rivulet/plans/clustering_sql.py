"""DuckDB SQL stating what the point checks return (tables as views)."""

POINT_VALIDATION_SQL = """
SELECT DISTINCT point_id,
       CASE WHEN features IS NULL THEN 'null_features'
            WHEN len(features) <> 2 THEN 'bad_length'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
                 THEN 'not_finite'
            WHEN weighCol IS NULL OR isnan(weighCol) OR weighCol <= 0 THEN 'bad_weight'
            ELSE 'ok' END AS status
FROM points
"""
