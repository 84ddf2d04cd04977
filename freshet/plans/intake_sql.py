"""CDC message decoding and upload parsing in DuckDB SQL."""

from freshet.schemas import READINGS, USERS, TableSpec

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_MESSAGES = """(
    SELECT lsn, CASE WHEN json_type(body, '$.change') = 'ARRAY' THEN body -> '$.change[*]' END AS changes
    FROM (SELECT DISTINCT lsn, CASE WHEN json_valid(payload) THEN payload END AS body FROM wal_messages)
)"""
_CHANGE_ELEMENTS = f"""(
    SELECT lsn, (generate_subscripts(changes, 1) - 1)::INT AS change_index, unnest(changes) AS element
    FROM {_MESSAGES}
)"""


def _parse_timestamp(text_expr: str, fraction_pattern: str) -> str:
    is_valid = f"regexp_full_match({text_expr}, '{_TIMESTAMP_PATTERN}(\\.{fraction_pattern})?') AND {text_expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text_expr} AS TIMESTAMP) END"


def decode_table_changes(spec: TableSpec) -> str:
    """Return a subquery that decodes one table's CDC changes, dropping those with a null key."""

    def decode_column(name: str, sql_type: str) -> str:
        text_expr = f"texts[list_position(labels, '{name}')]"
        if sql_type == "timestamp":
            return f"make_timestamptz(epoch_us({_parse_timestamp(text_expr, '[0-9]+')})) AS {name}"
        return f"TRY_CAST({text_expr} AS {sql_type}) AS {name}"

    return f"""(
        SELECT lsn, change_index, op, {", ".join(decode_column(*column) for column in spec.types.items())}
        FROM (
            SELECT lsn, change_index, upper((element ->> 'kind')[1]) AS op,
                if(op = 'D', element ->> '$.oldkeys.keynames[*]', element ->> '$.columnnames[*]') AS labels,
                if(op = 'D', element ->> '$.oldkeys.keyvalues[*]', element ->> '$.columnvalues[*]') AS texts
            FROM {_CHANGE_ELEMENTS}
            WHERE (element ->> 'table') = '{spec.name}'
                AND (element ->> 'kind') IN ('insert', 'update', 'delete')
        )
        WHERE {spec.key[0]} IS NOT NULL
    )"""


DECODED_READING_CHANGES = f"SELECT * FROM {decode_table_changes(READINGS)}"

SCHEMA_DRIFT = f"""
WITH writes AS (
    SELECT lsn, element ->> 'table' AS table_name, coalesce(element ->> '$.columnnames[*]', []) AS labels,
        element ->> '$.columntypes[*]' AS types, element ->> '$.columnvalues[*]' AS texts,
        CASE table_name WHEN '{USERS.name}' THEN {USERS.columns} WHEN '{READINGS.name}' THEN {READINGS.columns} END
            AS declared
    FROM {_CHANGE_ELEMENTS} WHERE (element ->> 'kind') IN ('insert', 'update') AND declared IS NOT NULL
),
named AS (SELECT *, unnest(list_distinct(labels || declared)) AS column_name FROM writes),
placed AS (SELECT *, list_position(labels, column_name) AS place FROM named)
SELECT table_name, column_name,
    CASE WHEN place IS NULL THEN 'missing' WHEN column_name IN declared THEN 'declared' ELSE 'undeclared' END AS status,
    types[place] AS column_type, count(*) AS write_count, count(*) FILTER (texts[place] IS NULL) AS null_count,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM placed GROUP BY ALL
"""

MESSAGE_AUDIT = f"""
SELECT CASE WHEN changes IS NULL THEN 'unusable' WHEN len(changes) = 0 THEN 'empty' ELSE 'ok' END AS status,
    element ->> 'table' AS table_name, element ->> 'kind' AS kind,
    count(DISTINCT lsn) AS message_count, count(change_index) AS change_count,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM {_MESSAGES} LEFT JOIN {_CHANGE_ELEMENTS} USING (lsn)
GROUP BY ALL
"""

_PARSE_MEASURE_TEMPLATE = "CASE WHEN regexp_full_match({0}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({0} AS DECIMAL(10,2)) END"
CONFORMED_UPLOADS = f"""
WITH split AS (
    SELECT *, string_split(line_text, ',') AS parts,
        [nullif(trim(part, ' '), '') FOR part IN parts[1:6] || [array_to_string(parts[7:], ',')]] AS f
    FROM reading_uploads
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{{1,18}}') THEN f[1]::BIGINT END AS user_id,
        {_PARSE_MEASURE_TEMPLATE.format("f[2]")} AS amount, {_PARSE_MEASURE_TEMPLATE.format("f[3]")} AS cost,
        date_trunc('millisecond', {_parse_timestamp("f[4]", "[0-9]{1,6}")}) AS taken,
        {_PARSE_MEASURE_TEMPLATE.format("f[5]")} AS counter_before, {_PARSE_MEASURE_TEMPLATE.format("f[6]")} AS counter_after
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN coalesce(len(parts), 0) < 7 THEN 'bad_shape'
        WHEN f[1] IS NOT NULL AND user_id IS NULL THEN 'bad_user'
        WHEN list_count([f[2], f[3], f[5], f[6]]) > list_count([amount, cost, counter_before, counter_after])
            THEN 'bad_number'
        WHEN f[4] IS NOT NULL AND taken IS NULL THEN 'bad_date'
        WHEN length(f[7]) > 200 THEN 'long_remark'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT line.line_id, line.status, ok.user_id, ok.amount AS consumption_amount, ok.cost AS consumption_cost,
    coalesce(make_timestamptz(epoch_us(ok.taken)), ok.received_at) AS consumption_date,
    ok.counter_before AS meter_reading_before, ok.counter_after AS meter_reading_after, ok.f[7] AS remark
FROM judged line LEFT JOIN judged ok ON ok.line_id = line.line_id AND ok.status = 'ok'
"""

BULK_LOADED_READINGS = f"""
SELECT (SELECT coalesce(max(consumption_id), 0) FROM power_consumption) + row_number() OVER (ORDER BY line_id)
    AS consumption_id, * EXCLUDE (line_id, status)
FROM ({CONFORMED_UPLOADS})
WHERE status = 'ok' AND (user_id IS NULL OR user_id IN (SELECT user_id FROM power_user))
"""
