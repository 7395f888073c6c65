"""DuckDB SQL equivalents of the splits, encodings and cross products, using their default settings."""

from tallyhouse.plans.ingest_sql import CENSUS_LINES

_STUDENT_NUMERIC_COLUMNS = "age studytime failures famrel freetime goout dalc walc health absences g1 g2 g3".split()
_NOT_NULL_CONDITION = " AND ".join(
    f"{name} IS NOT NULL" for name in _STUDENT_NUMERIC_COLUMNS
)


def _shuffled_students_sql(condition: str) -> str:
    return f"""
        SELECT *, if(row_no < (4 * n + 4) // 5, 'train', 'test') AS split
        FROM (SELECT *, row_number() OVER (ORDER BY md5('2021:' || student_id), student_id) - 1 AS row_no,
                     count(*) OVER () AS n
              FROM students WHERE {condition})
    """


def _feature_vector_sql(
    numeric_columns: list[str], categorical_columns: list[str], levels_alias: str
) -> str:
    """Return SQL for a feature vector of numeric values followed by one-hot encoded categories.

    The outer query must alias its input as ``t`` and join ``_category_levels_sql`` under ``levels_alias``.
    """
    indicators = [
        f"list_transform(coalesce({levels_alias}.{name}, []), lambda level: (level IS NOT DISTINCT FROM t.{name})::INT)"
        for name in categorical_columns
    ]
    return (
        f"flatten([[{', '.join(numeric_columns)}], {', '.join(indicators)}])::DOUBLE[]"
    )


def _category_levels_sql(categorical_columns: list[str], source_sql: str) -> str:
    levels = [
        f"list(DISTINCT {name} ORDER BY {name}) FILTER ({name} IS NOT NULL) AS {name}"
        for name in categorical_columns
    ]
    return f"SELECT {', '.join(levels)} FROM {source_sql}"


SHUFFLED_SPLIT = (
    f"SELECT student_id, row_no, split FROM ({_shuffled_students_sql('true')})"
)

BLOCK_FOLD_SETS = f"""
    SELECT fold::INT AS fold, student_id,
           if(row_no >= fold * (n // 5) AND row_no < (fold + 1) * (n // 5), 'test', 'train') AS split
    FROM (SELECT *, unnest(range(5)) AS fold FROM ({_shuffled_students_sql("g3 IS NOT NULL")}))
"""

_STUDENT_CATEGORICAL_COLUMNS = (
    "school sex famsize activities higher internet romantic".split()
)

STUDENT_VECTORS = f"""
    SELECT student_id, {_feature_vector_sql(_STUDENT_NUMERIC_COLUMNS[:-1], _STUDENT_CATEGORICAL_COLUMNS, "levels")} AS features, g3
    FROM students t, ({_category_levels_sql(_STUDENT_CATEGORICAL_COLUMNS, "students WHERE g3 IS NOT NULL")}) levels
"""

_CENSUS_NUMERIC_COLUMNS = (
    "age fnlwgt education_num capital_gain capital_loss hours_per_week".split()
)
_CENSUS_CATEGORICAL_COLUMNS = (
    "workclass marital_status occupation relationship race sex native_country".split()
)

CENSUS_VECTORS = f"""
    WITH lines AS ({CENSUS_LINES})
    SELECT file_id, line_no, {_feature_vector_sql(_CENSUS_NUMERIC_COLUMNS, _CENSUS_CATEGORICAL_COLUMNS, "levels")} AS features, income
    FROM lines t, ({_category_levels_sql(_CENSUS_CATEGORICAL_COLUMNS, "lines")}) levels
"""


def _train_aggregate_sql(agg_function: str, column: str) -> str:
    return f"{agg_function}(if(split = 'train', {column}, NULL)) OVER ()"


_Z_SCORES = ", ".join(
    f"coalesce(({name} - {_train_aggregate_sql('avg', name)}) / nullif({_train_aggregate_sql('stddev_samp', name)}, 0), 0)"
    for name in _STUDENT_NUMERIC_COLUMNS
)

STANDARDISED_STUDENTS = f"""
    SELECT student_id, split, z, z[-1] * deviation + mean AS g3_restored
    FROM (SELECT *, [{_Z_SCORES}] AS z, {_train_aggregate_sql("stddev_samp", "g3")} AS deviation,
                 {_train_aggregate_sql("avg", "g3")} AS mean
          FROM ({_shuffled_students_sql(_NOT_NULL_CONDITION)}))
"""

PRODUCT_SUMS_BY_SCHOOL = f"""
    SELECT school, term_i::INT AS term_i, term_j::INT AS term_j,
           sum(terms[term_i + 1] * terms[term_j + 1]) AS product_sum
    FROM (SELECT *, unnest(range(term_i, 14)) AS term_j
          FROM (SELECT school, [1, {", ".join(_STUDENT_NUMERIC_COLUMNS)}]::DOUBLE[] AS terms, unnest(range(14)) AS term_i
                FROM students WHERE {_NOT_NULL_CONDITION}))
    GROUP BY 1, 2, 3
"""
