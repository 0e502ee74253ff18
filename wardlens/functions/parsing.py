"""Strict string parsers. Input that doesn't match the expected format exactly becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts alone are too lenient: they accept 'NaN', '12d' and '2024-1'.
_DECIMAL = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_COUNT = r"\A[0-9]{1,9}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# A quote is special only at the start of a field, where it may enclose commas and line breaks.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_LINE = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal, with optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer."""
    return F.when(text.rlike(_COUNT), text.try_cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_date_key(key: Column) -> Column:
    """Return whether an integer is a valid eight-digit yyyyMMdd date key."""
    year = F.floor(key / 10_000)
    month = F.floor(key / 100) % 100
    day = key % 100
    is_valid_year_month = year.between(1000, 9999) & month.between(1, 12)
    month_start = F.when(is_valid_year_month, F.make_date(year, month, F.lit(1)))
    return F.coalesce(
        day.between(1, F.dayofmonth(F.last_day(month_start))), F.lit(False)
    )


def strip_white_space(text: Column) -> Column:
    """Strip surrounding Unicode whitespace. ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def split_csv_lines(document: Column) -> Column:
    """Split a CSV document into non-empty lines, preserving line breaks inside quoted fields."""
    return F.array_remove(F.regexp_extract_all(document, F.lit(_CSV_LINE), 0), "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this needs no fixed schema."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )
    return F.transform(fields, unquote)


def parse_json(text: Column, data_type: str) -> Column:
    """Parse strict JSON into a struct of ``content`` (typed as ``data_type``) and ``is_whole``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    twice: wrapped in an object whose last field is ``is_whole``, and wrapped in an array. Trailing
    content that is valid in one wrapper causes a syntax error or an extra element in the other.
    """
    envelope = F.concat(F.lit('{"content":'), text, F.lit(',"is_whole":true}'))
    parsed = F.from_json(
        envelope, f"content {data_type}, is_whole boolean", _STRICT_JSON_OPTIONS
    )
    return F.when(
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, parsed
    )


def json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_number(variant: Column) -> Column:
    """Return a variant's value if it is a finite JSON number; strings and booleans become null."""
    is_number = F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, finite_or_null(variant.try_cast("double")))
