"""Strict parsing of raw text. Malformed input gives null instead of raising an error."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import finite_or_null
from tallyhouse.functions.columns import ColumnLike, as_column

_DECIMAL = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'

# By default, Spark's JSON reader is more lenient than the standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with that column's value, for example to build a post URL."""
    parts = []
    for literal, column_name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if column_name:
            parts.append(F.col(column_name).cast("string"))
    return F.concat(*parts)


def parse_integer(text: ColumnLike, integer_type: str = "bigint") -> Column:
    """Parse an integer with an optional sign and surrounding whitespace. Overflow gives null."""
    return as_column(text).try_cast(integer_type)


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects ``nan``, ``inf``, ``1d`` and hex floats."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def split_lines(text: ColumnLike) -> Column:
    """Split text on LF or CRLF. A trailing newline produces an empty last element."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def delimiter_pattern(delimiter: str) -> str:
    """Validate a CSV delimiter and escape it for use in a regex, inside or outside a character class."""
    if (
        len(delimiter) != 1
        or not delimiter.isascii()
        or delimiter.isalnum()
        or delimiter in '"\r\n'
    ):
        raise ValueError(
            f"{delimiter!r} is not one ASCII character other than a letter, digit, quote or line end."
        )
    return f"\\x{ord(delimiter):02x}"


def split_csv(line: ColumnLike, delimiter: str = ",") -> Column:
    """Split a CSV line into any number of fields. Fields may be quoted, with ``""`` as an escaped quote."""
    line = as_column(line)
    sep = delimiter_pattern(delimiter)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(f"({_QUOTED_FIELD}|[^{sep}]*+){sep}")
    )
    # Java's split has a fast path for a single escaped character that avoids compiling a regex.
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, f"\\{delimiter}")
    )


def is_csv_record(text: ColumnLike, delimiter: str = ",") -> Column:
    """Check for valid CSV quoting: every quote opens a field, closes one or is escaped by doubling."""
    text = as_column(text)
    sep = delimiter_pattern(delimiter)
    field_pattern = f'(?>{_QUOTED_FIELD}|[^"{sep}]*+)'
    return ~text.contains('"') | text.rlike(
        rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"
    )


def _with_end_marker(text: Column) -> Column:
    """Wrap the text in a JSON array, followed by its SHA-1 digest as a sentinel.

    Spark stops parsing after the first value and ignores trailing content. The array forces the parser to
    consume the whole text, and the sentinel cannot be forged because a text cannot contain its own digest.
    """
    return F.concat(F.lit("["), text, F.lit(',"'), F.sha1(text), F.lit('"]'))


def parse_json_document(text: ColumnLike) -> Column:
    """Parse JSON into a VARIANT in one pass. Return null unless the whole text is one valid JSON object."""
    text = as_column(text)

    def unwrap_if_valid(wrapped: Column) -> Column:
        reached_end = F.try_variant_get(wrapped, "$[1]", "string") == F.sha1(text)
        return F.when(
            reached_end & text.rlike(r"\A\s*\{"),
            F.variant_get(wrapped, "$[0]", "variant"),
        )

    return F.transform(
        F.array(F.try_parse_json(_with_end_marker(text))), unwrap_if_valid
    )[0]


def is_json_object(text: ColumnLike) -> Column:
    """Check whether the whole text is one valid JSON object."""
    text = as_column(text)
    reached_end = F.get(
        F.from_json(_with_end_marker(text), "array<string>", STRICT_JSON), 1
    ).eqNullSafe(F.sha1(text))
    return text.rlike(r"\A\s*\{") & reached_end


def parse_json_object(text: ColumnLike, schema: str) -> Column:
    """Parse JSON into a struct with ``schema``. Return null unless the whole text is one valid JSON object."""
    return F.when(is_json_object(text), F.from_json(text, schema, STRICT_JSON))
