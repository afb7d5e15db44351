"""DuckDB SQL for matching against a fixed cluster catalog. Plain SQL cannot express mining."""

from logmill.queries.parsing_sql import BRACKET_TIMES, SPACE, strip_sql

SAVED_CLUSTER_MATCHES = f"""
SELECT upload_id, line_no, CASE WHEN similarity >= 0.4 THEN cluster_id ELSE -1 END AS cluster_id,
    similarity, coalesce(similarity >= 0.4 AND matches = constants, false) AS fits
FROM (
    SELECT *, len(list_filter(slots, lambda slot: slot <> '<*>')) AS constants,
        len(list_filter(slots, lambda slot, i: slot <> '<*>' AND slot = tokens[i])) AS matches,
        matches / len(tokens) AS similarity
    FROM (SELECT *, regexp_split_to_array(raw, '{SPACE}+') AS tokens FROM ({BRACKET_TIMES}))
    LEFT JOIN (
        SELECT cluster_id, regexp_split_to_array(template, '{SPACE}+') AS slots
        FROM (SELECT cluster_id, {strip_sql("cluster_template")} AS template FROM saved_clusters)
        WHERE template <> ''
    ) ON len(slots) = len(tokens)
    QUALIFY row_number() OVER (
        PARTITION BY upload_id, line_no ORDER BY matches DESC, constants, cluster_id
    ) = 1
)
"""
