"""DuckDB SQL for the rule-based labelling and metadata enrichment queries."""

from logmill.queries.parsing_sql import BRACKET_TIMES, strip_sql
from logmill.queries.templates_sql import TEMPLATE_RECALL

_LABEL = strip_sql("final_label")
_RESOLVED = f"{_LABEL} NOT IN ('', 'unknown', 'unlabeled')"

_RULE_MATCHES = f"""
SELECT DISTINCT upload_id, line_no, raw, priority
FROM ({BRACKET_TIMES})
JOIN (SELECT priority, unnest(match_any) AS test FROM label_rules)
    ON contains(
        lower(CASE coalesce(test.field_name, 'raw')
            WHEN 'raw' THEN raw WHEN 'timestamp' THEN timestamp END),
        lower(nullif(test.needle, ''))
    )
"""

RULE_LABELS = f"""
SELECT upload_id, line_no, priority AS rule_priority,
    coalesce(outcome.final_label, 'unknown') AS final_label,
    coalesce(outcome.severity, 'info') AS severity,
    coalesce(outcome.owner_team, 'unknown') AS owner_team,
    coalesce(outcome.tags, '') AS tags
FROM ({BRACKET_TIMES})
LEFT JOIN (SELECT upload_id, line_no, min(priority) AS priority FROM ({_RULE_MATCHES}) GROUP BY ALL)
    USING (upload_id, line_no)
LEFT JOIN label_rules USING (priority)
"""


def _enriched_labels_sql(metadata_sql: str) -> str:
    enriched_columns = ", ".join(
        f"CASE WHEN ruled.{name} IN ('{default}', '') AND entry.{name} <> '' "
        f"THEN entry.{name} ELSE ruled.{name} END AS {name}"
        for name, default in (
            ("severity", "info"),
            ("owner_team", "unknown"),
            ("tags", ""),
        )
    )
    return f"""
    SELECT upload_id, line_no, final_label, {enriched_columns}
    FROM ({RULE_LABELS}) ruled
    LEFT JOIN ({metadata_sql}) entry ON entry.label = CASE WHEN {_RESOLVED} THEN {_LABEL} END
    """


_SAVED_METADATA = "SELECT label, severity, owner_team, tags FROM label_metadata"

_UPDATED_METADATA = f"""
{_SAVED_METADATA}
UNION ALL
SELECT {_LABEL}, coalesce(nullif({strip_sql("severity")}, ''), 'info'),
    coalesce(nullif({strip_sql("owner_team")}, ''), 'unknown'), {strip_sql("tags")}
FROM ({RULE_LABELS})
WHERE {_LABEL} NOT IN (SELECT label FROM label_metadata)
QUALIFY row_number() OVER (PARTITION BY {_LABEL} ORDER BY upload_id, line_no) = 1
"""

ENRICHED_LABELS = _enriched_labels_sql(_SAVED_METADATA)

RULES_MODE_LABELS = f"""
SELECT upload_id, line_no, timestamp, raw, final_label, severity, owner_team, tags,
    -1::BIGINT AS cluster_id, '' AS model_template, '' AS cluster_template, 'unknown' AS auto_label
FROM ({_enriched_labels_sql(_UPDATED_METADATA)}) JOIN ({BRACKET_TIMES}) USING (upload_id, line_no)
"""

TEAM_WORKLOAD = f"""
SELECT *, lines / sum(lines) OVER (PARTITION BY owner_team) AS team_share
FROM (
    SELECT owner_team, final_label, severity, count(*) AS lines,
        count(DISTINCT upload_id) AS uploads
    FROM ({RULES_MODE_LABELS}) GROUP BY ALL
)
"""

RULE_OVERLAPS = f"""
SELECT winner_priority, loser_priority, count(*) AS lines,
    winner.outcome.final_label IS NOT DISTINCT FROM loser.outcome.final_label AS same_label,
    first(raw ORDER BY upload_id, line_no) AS example
FROM (
    SELECT upload_id, line_no, raw, priority AS loser_priority,
        min(priority) OVER (PARTITION BY upload_id, line_no) AS winner_priority
    FROM ({_RULE_MATCHES})
)
JOIN label_rules winner ON winner.priority = winner_priority
JOIN label_rules loser ON loser.priority = loser_priority
WHERE loser_priority > winner_priority
GROUP BY ALL
"""

MEMORY_CONFLICTS = f"""
SELECT model_template, final_label AS rule_label, auto_label AS saved_label, count(*) AS lines,
    template_lines
FROM (
    SELECT *, count(*) OVER (PARTITION BY model_template) AS template_lines
    FROM ({TEMPLATE_RECALL}) JOIN ({RULE_LABELS}) USING (upload_id, line_no)
)
WHERE remembered AND {_RESOLVED} AND final_label <> auto_label
GROUP BY ALL
"""

MASTER_AT_AUDIT = f"""
SELECT upload_id, line_no, job_id AS batch_id, filename AS source_file, 'rules' AS job_mode,
    timestamp, raw, final_label, severity, owner_team, tags
FROM ({ENRICHED_LABELS})
JOIN ({BRACKET_TIMES}) USING (upload_id, line_no)
JOIN uploads USING (upload_id)
WHERE upload_id <= (SELECT max(upload_id) FROM uploads WHERE created_at < '2024-04-15')
"""
