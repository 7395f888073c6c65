"""CSV sources: census extracts, files with headers, numeric matrices and summary sheets.

The ``parse_`` functions take landed files and track each row's source file and line. The ``read_`` functions take
a path and handle files too large to ingest as a single row. For large files with headers, see ``records``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import array_literal
from tallyhouse.functions.labels import binary_label, case_when
from tallyhouse.functions.text import parse_integer, parse_number, split_csv
from tallyhouse.sources.landed import accepted, explode_lines, validation_columns
from tallyhouse.sources.tables import schema_of

# Census fields in positional order, excluding the trailing income class.
CENSUS_FIELDS = {
    "age": "int",
    "workclass": "string",
    "fnlwgt": "bigint",
    "education": "string",
    "education_num": "int",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "int",
    "capital_loss": "int",
    "hours_per_week": "int",
    "native_country": "string",
}

# Accepted labels for the two income classes; test extracts add a trailing dot.
HIGH_INCOME = (">50K", ">50K.")
LOW_INCOME = ("<=50K", "<=50K.")


def _first_line(body_col: str) -> Column:
    return F.regexp_extract(body_col, r"(?s)\A(.*?)(?:\r?\n|\z)", 1)


def parse_census(files: DataFrame) -> DataFrame:
    """Parse headerless census files into validated rows, encoding ``income`` as 0 or 1. Strings are not trimmed.

    Blank lines and the preamble line of a ``.test`` file are skipped rather than rejected.
    """
    line = F.col("line")
    field_patterns = [
        r"[^,]*+" if dtype == "string" else r" *+\d{1,9}+ *+"
        for dtype in CENSUS_FIELDS.values()
    ]
    income_pattern = "|".join(
        rf"\Q{income_label}\E" for income_label in (*HIGH_INCOME, *LOW_INCOME)
    )
    is_valid = line.rlike(rf"\A{','.join(field_patterns)}, *+(?:{income_pattern}) *\z")
    error = case_when(
        [
            (is_valid, None),
            (
                F.regexp_count(line, F.lit(",")) != len(field_patterns),
                "wrong number of fields",
            ),
        ],
        default="unreadable number or income",
    )
    is_preamble = (F.col("line_no") == 1) & F.col("path").endswith(".test") & ~is_valid
    lines = explode_lines(files, "path").filter((F.trim(line) != "") & ~is_preamble)
    lines = lines.withColumns({"fields": F.split(line, ","), "problem": error})
    typed_cols = [
        F.expr(f"try_cast(get(fields, {position}) AS {dtype}) AS {name}")
        for position, (name, dtype) in enumerate(CENSUS_FIELDS.items())
    ]
    label = binary_label(
        F.trim(F.get("fields", len(field_patterns))), HIGH_INCOME, LOW_INCOME
    )
    return lines.select(
        "file_id",
        "line_no",
        *typed_cols,
        label.alias("income"),
        *validation_columns(F.col("problem"), "line"),
    )


def parse_headed_csv(
    files: DataFrame, column_types: Mapping[str, str], optional: Collection[str] = ()
) -> DataFrame:
    """Parse CSV files into validated rows, matching columns case-insensitively against each file's header.

    ``column_types`` maps lower-case names to ``string``, ``double`` or an integer type; other columns are
    dropped. If a required column is missing, the entire file is rejected with a single error on line 1.
    """
    required = array_literal(
        [name for name in column_types if name not in optional], "string"
    )
    positions = F.transform(
        array_literal(column_types, "string"),
        lambda name: F.array_position("header", name),
    )
    files_with_header = (
        files.fillna({"body": ""})
        .withColumn("header", split_csv(F.lower(_first_line("body"))))
        .withColumns(
            {
                "width": F.size("header"),
                "positions": positions,
                "lacking": F.array_join(F.array_except(required, "header"), ", "),
            }
        )
    )
    error = case_when(
        [
            (F.col("lacking") != "", F.concat(F.lit("header lacks "), "lacking")),
            (F.size("fields") != F.col("width"), "wrong number of fields"),
        ]
    )
    lines = (
        explode_lines(files_with_header, "width", "positions", "lacking")
        .filter("if(lacking = '', line_no > 1 AND line != '', line_no = 1)")
        .withColumn("fields", split_csv("line"))
        .withColumn(
            "wanted",
            F.expr("transform(positions, at -> nullif(get(fields, int(at) - 1), ''))"),
        )
    )

    def parse_field(index: int, dtype: str) -> Column:
        text = F.get("wanted", index)
        if dtype == "string":
            return text
        return parse_number(text) if dtype == "double" else parse_integer(text, dtype)

    typed_cols = [
        parse_field(index, dtype).alias(name)
        for index, (name, dtype) in enumerate(column_types.items())
    ]
    return lines.select(
        "file_id", "line_no", *typed_cols, *validation_columns(error, "line")
    )


def parse_grades(files: DataFrame) -> DataFrame:
    """Parse student records into validated rows. ``g3`` is optional because files of ungraded students may omit it."""
    column_types = {
        f.name: f.dataType.simpleString()
        for f in schema_of("students")
        if f.name != "student_id"
    }
    return parse_headed_csv(files, column_types, optional={"g3"})


def _parse_matrix_rows(lines: DataFrame, feature_count: int) -> DataFrame:
    field_count_error = F.when(
        F.size(F.split("line", ",")) != feature_count + 1, "wrong number of fields"
    )
    return lines.withColumn(
        "cells", F.transform(F.split("line", ","), parse_number)
    ).select(
        *[name for name in lines.columns if name != "line"],
        F.slice("cells", 1, feature_count).alias("features"),
        F.get("cells", feature_count).alias("label"),
        F.size(F.filter("cells", F.isnull)).alias("missing_cells"),
        *validation_columns(field_count_error, "line"),
    )


def parse_numeric_matrix(files: DataFrame, feature_count: int = 30) -> DataFrame:
    """Parse numeric files into validated rows of features and a label, skipping headers. Invalid values become null."""
    return _parse_matrix_rows(
        explode_lines(files).filter("line_no > 1 AND line != ''"), feature_count
    )


def parse_sheets(files: DataFrame) -> DataFrame:
    """Parse each data line of small unquoted sheets into a ``label``, the remaining ``cells`` and their ``headers``.

    Lines whose field count differs from the header's are skipped.
    """
    files_with_header = files.withColumns(
        {
            "header": F.split(_first_line("body"), ","),
            "body": F.regexp_replace("body", r"\r?\n\z", ""),
        }
    )
    lines = explode_lines(files_with_header, "org", "header").withColumn(
        "fields", F.split("line", ",")
    )
    return lines.filter("line_no > 1 AND size(fields) = size(header)").selectExpr(
        "org",
        "file_id",
        "line_no",
        "fields[0] AS label",
        "slice(header, 2, size(header)) AS headers",
        "slice(fields, 2, size(fields)) AS cells",
    )


def read_headerless_csv(
    spark: SparkSession, path: str, schema: str, preamble_prefix: str | None = None
) -> DataFrame:
    """Read CSV files by column position, skipping blank and preamble lines. Strings keep their leading spaces."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    if preamble_prefix:
        lines = lines.filter(~F.col("value").startswith(preamble_prefix))
    typed_cols = [
        F.get("fields", position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(StructType.fromDDL(schema))
    ]
    return lines.select(split_csv("value").alias("fields")).select(*typed_cols)


def read_numeric_matrix(
    spark: SparkSession, path: str, feature_count: int = 30
) -> DataFrame:
    """Read the valid rows from numeric CSV files that have a header line."""
    # Use a separator that never occurs, so the CSV reader returns whole lines but still drops each file's header.
    lines = spark.read.csv(path, "line string", header=True, sep="\x1f", quote="")
    return accepted(_parse_matrix_rows(lines, feature_count))
