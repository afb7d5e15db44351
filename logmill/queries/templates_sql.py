"""DuckDB SQL for the template queries.

RE2 has no lookaround support and its word boundaries are ASCII-only. To work around both limits,
control characters are inserted as sentinels before masking and removed afterwards.
"""

from logmill.queries.parsing_sql import BRACKET_TIMES, SPACE, strip_sql

_HEX_DIGIT = "[[:xdigit:]]"
_UUID = f"{_HEX_DIGIT}{{8}}-{_HEX_DIGIT}{{4}}-[1-5]{_HEX_DIGIT}{{3}}-[89abAB]{_HEX_DIGIT}{{3}}-{_HEX_DIGIT}{{12}}"
_ALLOWED_TAG_PATTERN = "'<(IP|NUM|UUID|PATH|HEX|DATE|TIME|MS|HOST)>'"

# Each replacement is a (regex pattern, SQL replacement expression) pair.
_WRAP_LETTERS = (r"[^\PL[:ascii:]]", r"'_' || chr(2) || '\0' || chr(3) || '_'")
_UNWRAP_LETTERS = (r"_\x02|\x03_", "''")
_MASK_IP = (r"\b(\d{1,3}\.){3}\d{1,3}\b", "'<IP>'")
_MASK_NUMBERS = [
    (r"[A-Za-z]\d", r"'\0' || chr(1)"),
    (r"\d\x01?[A-Za-z]", r"chr(1) || '\0'"),
    (r"\d{3,}", "'<NUM>'"),
    (r"\x01", "''"),
]


def _regexp_replace_sql(expr: str, *replacements: tuple[str, str]) -> str:
    for pattern, replacement in replacements:
        expr = f"regexp_replace({expr}, '{pattern}', {replacement}, 'g')"
    return expr


_BASELINE = _regexp_replace_sql(
    "message",
    _WRAP_LETTERS,
    (rf"\b{_UUID}\b", "'<UUID>'"),
    _MASK_IP,
    (rf"(?i)\bport{SPACE}+\d+\b", "'port <NUM>'"),
    (r"/[^[:space:]:]+|[A-Za-z]:\\[^[:space:]]+", "'<PATH>'"),
    (rf"\b(0x{_HEX_DIGIT}+|{_HEX_DIGIT}{{8,}})\b", "'<HEX>'"),
    *_MASK_NUMBERS,
    _UNWRAP_LETTERS,
)
_LIGHT = _regexp_replace_sql(
    "message",
    _WRAP_LETTERS,
    (_UUID, "'<UUID>'"),
    _MASK_IP,
    *_MASK_NUMBERS,
    _UNWRAP_LETTERS,
)
_REPAIRED = _regexp_replace_sql(
    "light_template", (f"{SPACE}+", "' '"), ("[`\"'']", "''")
)


def _with_weak_template(messages_sql: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN list_bool_or(list_transform(
            regexp_extract_all(repaired, '<[^>]+>'),
            lambda tag: NOT regexp_full_match(tag, {_ALLOWED_TAG_PATTERN})
        )) THEN regexp_replace(repaired, '<[^>]+>', '<NUM>', 'g')
        ELSE repaired
    END AS template
    FROM (SELECT *, {_REPAIRED} AS repaired
          FROM (SELECT *, {_LIGHT} AS light_template FROM ({messages_sql})))
    """


def _with_model_template(lines_sql: str) -> str:
    message_expr = strip_sql(r"regexp_replace(raw, '^\[.*?\]', '')")
    return f"""
    SELECT * EXCLUDE (message, light_template, repaired, template),
        {strip_sql("template")} AS model_template
    FROM ({_with_weak_template(f"SELECT *, {message_expr} AS message FROM ({lines_sql})")})
    """


_MESSAGES = f"""
SELECT source_file, line_no, {strip_sql("line")} AS message FROM corpus_lines WHERE line <> ''
"""

BASELINE_TEMPLATES = f"SELECT *, {_BASELINE} AS template FROM ({_MESSAGES})"

TRAINING_PAIRS = _with_weak_template(f"SELECT * FROM ({_MESSAGES}) WHERE message <> ''")

MODEL_TEMPLATES = _with_model_template(
    f"SELECT upload_id, line_no, raw FROM ({BRACKET_TIMES})"
)

TAG_AUDIT = f"""
SELECT tag, allowed, sum(times)::BIGINT AS occurrences, count(*) AS lines,
    count(*) FILTER (NOT valid) AS invalid_lines
FROM (
    SELECT *, bool_and(allowed) OVER (PARTITION BY source_file, line_no) AS valid
    FROM (
        SELECT source_file, line_no, tag, regexp_full_match(tag, {_ALLOWED_TAG_PATTERN}) AS allowed,
            count(*) AS times
        FROM (SELECT *, unnest(regexp_extract_all(repaired, '<[^>]+>')) AS tag
              FROM ({TRAINING_PAIRS}))
        GROUP BY ALL
    )
)
GROUP BY ALL
"""

TEMPLATE_COUNTS = f"""
SELECT split_part(source_file, '/', -2) AS dataset, template, count(*) AS count
FROM ({BASELINE_TEMPLATES}) WHERE message <> '' GROUP BY ALL
"""

DATASET_SUMMARY = f"""
SELECT *, round_even(10000 * unique_templates / num_lines, 0) / 10000 AS template_density
FROM (
    SELECT split_part(source_file, '/', -2) AS dataset, count(*) AS num_lines,
        count(DISTINCT template) AS unique_templates
    FROM ({BASELINE_TEMPLATES}) GROUP BY ALL
)
"""

TOP_TEMPLATES = f"""
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY count DESC, template) AS rank,
    template, count
FROM ({TEMPLATE_COUNTS}) QUALIFY rank <= 20
"""

RARE_TEMPLATES = f"""
SELECT dataset, template, count, gap / sqrt(spread) AS z_score
FROM (
    SELECT *, count * count(*) OVER system - sum(count) OVER system AS gap,
        count(*) OVER system * sum(count * count) OVER system
            - sum(count) OVER system * sum(count) OVER system AS spread
    FROM ({TEMPLATE_COUNTS}) WINDOW system AS (PARTITION BY dataset)
)
WHERE gap < 0 AND gap * gap >= 9 * spread
"""

TEMPLATE_RECALL = f"""
SELECT upload_id, line_no, lines.model_template, label IS NOT NULL AS remembered,
    coalesce(label, 'unknown') AS auto_label
FROM ({MODEL_TEMPLATES}) lines
LEFT JOIN template_memory ON template_memory.model_template = nullif(lines.model_template, '')
"""

_EXAMPLES = f"""
SELECT example_id, {strip_sql("raw")} AS raw, {strip_sql("final_label")} AS label
FROM labelled_examples
"""

MEMORY_EVALUATION = f"""
SELECT *, covered / examples AS coverage, correct / nullif(covered, 0) AS accuracy
FROM (
    SELECT label, count(*) AS examples, count(*) FILTER (known) AS covered,
        count(*) FILTER (known AND label = first_label) AS correct
    FROM (
        SELECT label, model_template <> '' AND row_number() OVER alike > 1 AS known,
            first_value(label) OVER alike AS first_label
        FROM ({_with_model_template(_EXAMPLES)})
        WHERE raw <> '' AND label NOT IN ('', 'unknown', 'unlabeled')
        WINDOW alike AS (PARTITION BY model_template ORDER BY example_id)
    )
    GROUP BY label
)
"""
