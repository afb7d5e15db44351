"""DuckDB SQL for the parsing queries."""

# RE2 character classes for Unicode whitespace and non-word characters (word delimiters).
SPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"
_NON_WORD_CHAR = r"[^\pL\pN_]"


def strip_sql(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


BRACKET_TIMES = rf"""
SELECT *, CASE
    WHEN regexp_full_match(
        timestamp, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?'
    ) THEN try_cast(timestamp AS TIMESTAMP)
END AS event_time
FROM (
    SELECT *, regexp_extract(raw, '^\[(.*?)\]', 1) AS timestamp
    FROM (SELECT upload_id, line_no, {strip_sql("raw")} AS raw FROM upload_lines)
    WHERE raw <> ''
)
"""

HEADER_TIMES = rf"""
SELECT source_file, line_no, CASE
    WHEN regexp_matches(prefix, '^\d{{6}} \d{{6}}')
        THEN try_strptime(left(prefix, 13), '%y%m%d %H%M%S')
    WHEN regexp_full_match(prefix, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(,\d{{1,6}})?')
        THEN try_strptime(prefix, ['%Y-%m-%d %H:%M:%S,%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match(prefix, '[A-Za-z]{{3}} \d\d? \d\d?:\d\d?:\d\d?')
        THEN try_strptime('2024 ' || prefix, '%Y %b %d %H:%M:%S')
END AS timestamp
FROM (
    SELECT *, trim(regexp_replace(split_part(line, separator, 1), '{SPACE}+', ' ', 'g')) AS prefix
    FROM (
        SELECT *, list_filter(
            ['] ', ' - ', ': ', '  '], lambda s: contains(left(line, 40), s)
        )[1] AS separator
        FROM corpus_lines WHERE line <> ''
    )
)
"""

LEVELS_AND_COMPONENTS = rf"""
SELECT source_file, line_no, level,
    CASE level WHEN 'WARNING' THEN 'WARN' WHEN 'CRITICAL' THEN 'FATAL' ELSE level END
        AS normal_level,
    coalesce(
        nullif(regexp_extract(line, '([A-Za-z_][\pL\pN_.-]{{2,}})(\[\d+\])?:', 1), ''),
        nullif(
            regexp_extract(line, '(?:^|{_NON_WORD_CHAR})([A-Za-z_][\pL\pN_.-]+[\pL\pN_])', 1), ''
        )
    ) AS component
FROM (
    SELECT *, list_filter(
        ['TRACE', 'DEBUG', 'INFO', 'WARN', 'WARNING', 'ERROR', 'FATAL', 'CRITICAL'],
        lambda name: list_contains(words, name)
    )[1] AS level
    FROM (SELECT *, regexp_split_to_array(line, '{_NON_WORD_CHAR}+') AS words FROM corpus_lines)
    WHERE line <> ''
)
"""

LEVEL_TIMELINE = f"""
SELECT split_part(source_file, '/', -2) AS dataset, date_trunc('hour', timestamp) AS hour,
    coalesce(normal_level, '') AS level, count(*) AS lines,
    count(DISTINCT component) AS components, count(DISTINCT source_file) AS files
FROM ({HEADER_TIMES}) JOIN ({LEVELS_AND_COMPONENTS}) USING (source_file, line_no)
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""
