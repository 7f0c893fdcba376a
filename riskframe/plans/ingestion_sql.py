"""DuckDB reference SQL for testing the ingestion jobs, written independently of the operators."""

from collections.abc import Mapping

from riskframe.functions.csv_fields import MISSING_TOKENS
from riskframe.schema import APPLICATION_SCHEMA, HISTORY_SCHEMA

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_SPLIT_FIELDS_SQL = f"""CASE WHEN regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1)] END"""


def _cast_sql(column: str, data_type: str) -> str:
    if data_type == "string":
        return column
    number_pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if data_type == "double"
        else "[0-9]+"
    )
    cast_expr = f"try_cast(trim({column}) AS {data_type})"
    is_number = f"regexp_full_match({column}, ' *[+-]?{number_pattern} *') AND isfinite({cast_expr}::DOUBLE)"
    return f"CASE WHEN {is_number} THEN {cast_expr} END"


def parsed_lines_sql(table: str, schema: Mapping[str, str]) -> str:
    """Build a query parsing non-empty lines into is_header, header_ok, reason and typed columns."""
    header_checks = (
        f"len([n FOR n IN names IF n = '{name.upper()}']) = 1" for name in schema
    )
    text_exprs = (
        f"given[list_position(names, '{name.upper()}')] AS text_{name}"
        for name in schema
    )
    cast_exprs = (
        f"{_cast_sql(f'text_{name}', data_type)} AS {name}"
        for name, data_type in schema.items()
    )
    cast_failure_checks = (
        f"(text_{name} IS NOT NULL AND {name} IS NULL)" for name in schema
    )
    return f"""
    WITH unmarked AS (
        SELECT * REPLACE (if(line_no = 1 AND raw_line[1] = chr(65279), raw_line[2:], raw_line)
            AS raw_line) FROM {table}),
    split AS (SELECT *, {_SPLIT_FIELDS_SQL} AS fields FROM unmarked WHERE raw_line <> ''),
    headed AS (
        SELECT *, first_value(fields) OVER file AS names, row_number() OVER file = 1 AS is_header,
            [if(f IN {MISSING_TOKENS}, NULL, f) FOR f IN fields] AS given
        FROM split WINDOW file AS (PARTITION BY file_id ORDER BY line_no)),
    bound AS (
        SELECT *, coalesce({" AND ".join(header_checks)}, false) AS header_ok, {", ".join(text_exprs)}
        FROM headed)
    SELECT *, CASE WHEN is_header THEN NULL
        WHEN NOT header_ok THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quote'
        WHEN len(fields) > len(names) THEN 'extra_fields'
        WHEN {" OR ".join(cast_failure_checks)} THEN 'bad_number' END AS reason
    FROM (SELECT *, {", ".join(cast_exprs)} FROM bound)"""


REJECTED_CSV_LINES = f"""
SELECT 'application_lines' AS table_name, file_id, line_no, raw_line, reason
FROM ({parsed_lines_sql("application_lines", APPLICATION_SCHEMA)}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'history_lines', file_id, line_no, raw_line, reason
FROM ({parsed_lines_sql("history_lines", HISTORY_SCHEMA)}) WHERE reason IS NOT NULL
"""

_RECORD_SCHEMAS = {"applications": APPLICATION_SCHEMA, "credit_history": HISTORY_SCHEMA}
_CHECKS = [
    *(
        (
            table,
            name,
            "missing",
            f"{name} IS NULL" + f" OR isnan({name})" * (data_type == "double"),
        )
        for table, schema in _RECORD_SCHEMAS.items()
        for name, data_type in schema.items()
    ),
    ("applications", "days_birth", "positive", "days_birth > 0"),
    ("applications", "days_employed", "positive", "days_employed > 0"),
    ("applications", "cnt_children", "over_cap", "cnt_children > 5"),
    (
        "applications",
        "cnt_fam_members",
        "over_cap",
        "nullif(cnt_fam_members, 'NaN') > 6",
    ),
    ("credit_history", "months_balance", "positive", "months_balance > 0"),
    (
        "credit_history",
        "status",
        "no_weight",
        "status NOT IN ('0', '1', '2', '3', '5', 'C', 'X')",
    ),
]

INPUT_CHECKS = """
SELECT 'applications' AS table_name, 'id' AS column_name, 'repeated' AS check_name,
    count(id) - count(DISTINCT id) AS bad_rows, count(*) AS total_rows
FROM applications
UNION ALL
SELECT 'credit_history', 'months_balance', 'repeated', count(pair) - count(DISTINCT pair), count(*)
FROM (SELECT id || '/' || months_balance AS pair FROM credit_history)
""" + "".join(
    f"""UNION ALL SELECT '{table}', '{column}', '{check}', count(*) FILTER ({condition}), count(*)
    FROM {table}\n"""
    for table, column, check, condition in _CHECKS
)

JOIN_COVERAGE = """
WITH ids AS (
    SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN months IS NULL THEN 'applications_only'
        WHEN applied IS NULL THEN 'history_only' ELSE 'both' END AS side
    FROM (SELECT id, count(*) AS applied FROM applications GROUP BY id)
    FULL JOIN (SELECT id, count(*) AS months FROM credit_history GROUP BY id) USING (id))
SELECT side, count(id) AS n_ids, coalesce(sum(applied), 0)::BIGINT AS application_rows,
    coalesce(sum(months), 0)::BIGINT AS history_rows
FROM (VALUES ('both'), ('applications_only'), ('history_only'), ('null_id')) sides(side)
LEFT JOIN ids USING (side) GROUP BY side
"""
