"""DuckDB SQL equivalents of the typed tables produced by the ingestion jobs."""

FILE_LINES = r"""
    SELECT file_id, feed, org, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line,
           lines[1] AS first_line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files)
"""


def integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string expression as an integer, or yields null if it is invalid."""
    return rf"if(regexp_full_match({expr}, ' *[+-]?\d+ *'), try_cast({expr} AS {sql_type}), NULL)"


def _number_sql(expr: str) -> str:
    is_decimal = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"if({is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


def _timestamp_sql(expr: str) -> str:
    is_timestamp = rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')"
    return f"if({is_timestamp}, try_cast({expr} AS TIMESTAMP), NULL)"


_ENVELOPES = """
    SELECT *, if(json_type(document, '$.query_result.data.rows') = 'ARRAY',
                 json_extract(document, '$.query_result.data.rows[*]'), NULL) AS records
    FROM (SELECT file_id, org, body, if(json_valid(body), body, 'null') AS document
          FROM landed_files WHERE feed = 'goal_export')
"""

EXPORTED_GOALS = f"""
    SELECT file_id, (place - 1)::INT AS row_no, org,
           {integer_sql("(record ->> 'Goal ID')")} AS goal_id, {integer_sql("(record ->> 'Owner ID')")} AS owner_id,
           record ->> 'Goal Name' AS goal_name, {_number_sql("(record ->> 'Target')")} AS target,
           {_number_sql("(record ->> 'Current Value')")} AS current_value,
           {_timestamp_sql("(record ->> 'Due Date')")} AS due_date,
           {_timestamp_sql("(record ->> 'Last Updated At')")} AS last_updated_at
    FROM (SELECT file_id, org, generate_subscripts(records, 1) AS place, unnest(records) AS record
          FROM ({_ENVELOPES}))
"""

ENVELOPE_OUTCOMES = rf"""
    SELECT file_id, org,
           CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'blank'
                WHEN json_type(document) != 'OBJECT' THEN 'malformed'
                WHEN records IS NOT NULL THEN 'ok'
                WHEN (document ->> '$.job.status') = '4' THEN 'query_failed'
                ELSE 'no_result' END AS outcome,
           len(records) AS row_count,
           len(list_filter(records, lambda r: (r ->> 'Goal ID') IS NULL OR (r ->> 'Owner ID') IS NULL
                                              OR (r ->> 'Due Date') IS NULL)) AS incomplete_rows
    FROM ({_ENVELOPES})
"""

CENSUS_LINES = rf"""
    SELECT file_id, line_no, try_cast(f[1] AS INT) AS age, f[2] AS workclass, try_cast(f[3] AS BIGINT) AS fnlwgt,
           f[4] AS education, try_cast(f[5] AS INT) AS education_num, f[6] AS marital_status, f[7] AS occupation,
           f[8] AS relationship, f[9] AS race, f[10] AS sex, try_cast(f[11] AS INT) AS capital_gain,
           try_cast(f[12] AS INT) AS capital_loss, try_cast(f[13] AS INT) AS hours_per_week,
           f[14] AS native_country, starts_with(trim(f[15], ' '), '>')::INT AS income
    FROM (SELECT *, string_split(line, ',') AS f FROM ({FILE_LINES}) WHERE feed = 'census')
    WHERE len(f) = 15 AND trim(f[15], ' ') IN ('<=50K', '<=50K.', '>50K', '>50K.')
      AND list_bool_and(list_transform([1, 3, 5, 11, 12, 13], lambda i: regexp_full_match(f[i], ' *\d{{1,9}} *')))
"""

_GRADE_COLUMNS = """
    school sex age famsize studytime failures activities higher internet romantic famrel freetime goout dalc
    walc health absences g1 g2 g3
""".split()
_GRADE_STRING_COLUMNS = (
    "school",
    "sex",
    "famsize",
    "activities",
    "higher",
    "internet",
    "romantic",
)


def _csv_fields_sql(line: str) -> str:
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""list_transform({fields}, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def _grade_column_sql(name: str) -> str:
    expr = f"nullif(fields[list_position(header, '{name}')], '')"
    return f"{expr if name in _GRADE_STRING_COLUMNS else integer_sql(expr, 'INT')} AS {name}"


GRADE_LINES = f"""
    SELECT file_id, line_no, {", ".join(map(_grade_column_sql, _GRADE_COLUMNS))}
    FROM (SELECT *, {_csv_fields_sql("line")} AS fields, {_csv_fields_sql("lower(first_line)")} AS header
          FROM ({FILE_LINES}) WHERE feed = 'grades' AND line_no > 1)
    WHERE len(fields) = len(header) AND list_has_all(header, {_GRADE_COLUMNS[:-1]})
"""

MATRIX_LINES = f"""
    SELECT file_id, line_no, cells[1:30] AS features, cells[31] AS label,
           (31 - list_count(cells))::INT AS missing_cells
    FROM (SELECT *, list_transform(string_split(line, ','), lambda cell: {_number_sql("cell")}) AS cells
          FROM ({FILE_LINES}) WHERE feed = 'matrix' AND line_no > 1)
    WHERE len(cells) = 31
"""

IMAGE_TENSORS = """
    SELECT image_id,
           CASE WHEN image_set = 'test' THEN 'test'
                WHEN row_number() OVER (PARTITION BY image_set ORDER BY image_id)
                     <= count(*) OVER (PARTITION BY image_set) * 4 // 5 THEN 'fit'
                ELSE 'validation' END AS split,
           list_transform(pixels, lambda pixel: (pixel / 255e0)::FLOAT) AS scaled,
           list_transform(range(10), lambda k: (k = label)::INT::FLOAT) AS label_one_hot
    FROM garment_images
    WHERE label BETWEEN 0 AND 9 AND image_set IN ('train', 'test') AND len(pixels) = 784
      AND list_count(pixels) = 784 AND list_min(pixels) >= 0 AND list_max(pixels) <= 255
"""
