"""Column expressions for parsing CSV records and JSON lines stored in string columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, column

# Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
# A field is quoted only if it starts with a quote and the matching closing quote ends the field.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_END_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?=,|\r?\n|\r?\z)'
_UNQUOTED_FIELD_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_VALID_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_FIELD_END_PATTERN}|(?!"){_UNQUOTED_FIELD_PATTERN})'
)
_FIELD_PATTERN = rf'(?>"{_QUOTED_FIELD_END_PATTERN}|{_UNQUOTED_FIELD_PATTERN})'
_CSV_RECORD_PATTERN = rf"(?!\r?\n|\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Multiline field detection. START assumes the line begins outside quotes; the others, inside.
MULTILINE_FIELD_START_PATTERN = rf'\A(?:(?!"{_QUOTED_CONTENT_PATTERN}\z){_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
MULTILINE_FIELD_CONTINUATION_PATTERN = rf"\A{_QUOTED_CONTENT_PATTERN}\z"
MULTILINE_FIELD_END_PATTERN = rf"\A{_QUOTED_FIELD_END_PATTERN},?"

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^-0-9"]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'

# Matches the opening quote of a JSON string value whose first character suggests another type.
_AMBIGUOUS_STRING_PATTERN = r':\s*+"(?=[-0-9tf\[{\\])'

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def detect_file_format(file_name: ColumnOrName = "file_name") -> Column:
    """Return ``csv`` or ``json`` based on the file extension, or null for any other extension."""
    name = column(file_name)
    return F.when(name.endswith(".csv"), "csv").when(name.endswith(".json"), "json")


def csv_records(content: ColumnOrName) -> Column:
    """Split CSV content into non-empty records, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(column(content), F.lit(_CSV_RECORD_PATTERN), 0)


def extract_first_csv_record(content: ColumnOrName) -> Column:
    return F.regexp_extract(column(content), _CSV_RECORD_PATTERN, 0)


def is_malformed_csv(record: ColumnOrName) -> Column:
    """Check whether any quoted field is unterminated or has text after its closing quote."""
    return ~column(record).rlike(
        rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
    )


def split_csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into any number of raw fields, leaving quotes intact."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), column(record)), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def parse_csv_header(record: ColumnOrName) -> Column:
    """Parse a header record into an array of column names."""
    return F.transform(split_csv_fields(record), _unquote)


def get_csv_value(fields: ColumnOrName, index: ColumnOrName) -> Column:
    """Unquote the ``split_csv_fields`` entry at a zero-based index; null if empty or missing."""
    field = F.get(fields, index)
    return F.when(~field.isin("", '""'), _unquote(field))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def ends_with_first_object(line: ColumnOrName) -> Column:
    """Check that a line has no content after its first JSON object, which ``from_json`` ignores.

    This is guaranteed if the first closing brace is the last character. Otherwise, the line must
    parse as exactly one array element without closing the enclosing array.
    """
    line = column(line)

    def count_elements(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), line, F.lit(suffix)))

    is_single_element = count_elements("]").eqNullSafe(1) & count_elements(
        ",0]"
    ).eqNullSafe(2)
    return (F.instr(line, "}") == F.length(line)) | is_single_element


def parse_json_object(line: ColumnOrName) -> Column:
    """Parse top-level entries into a string map; null unless the line is a single JSON object."""
    single_object = F.when(ends_with_first_object(line), column(line))
    return F.from_json(single_object, "map<string, string>", STRICT_JSON_OPTIONS)


def restore_number_literals(value: Column, line: ColumnOrName, key: str) -> Column:
    """Restore the number literals in a key's value that ``from_json`` reformatted as doubles.

    A line is only reparsed if the key holds a number, array or object. Each number is first
    wrapped in a string with sentinel markers to preserve its original text.
    """
    line, sentinel = column(line), uuid.uuid4().hex
    tagged_line = F.regexp_replace(
        line, _NEXT_NUMBER_PATTERN, f'$1"{sentinel}<$2>{sentinel}"'
    )
    raw_value = F.regexp_replace(
        F.get_json_object(tagged_line, f"$.{key}"), f'"?{sentinel}<|>{sentinel}"?', ""
    )
    may_be_reformatted = value.substr(1, 1).isin(*'-0123456789[{"')
    is_number_or_nested = line.rlike(rf'"{key}"\s*+:\s*+[-0-9\[{{]')
    has_duplicate_key = line.rlike(rf'"{key}"\s*+:.*"{key}"\s*+:')
    return F.coalesce(
        F.when(
            may_be_reformatted & is_number_or_nested & ~has_duplicate_key, raw_value
        ),
        value,
    )


def tag_json_strings(line: ColumnOrName) -> Column:
    """Prefix ambiguous strings ("5" becomes "s5") so ``json_type`` can distinguish "5" from 5."""
    return F.regexp_replace(column(line), _AMBIGUOUS_STRING_PATTERN, "$0s")


def json_type(value: ColumnOrName) -> Column:
    """Infer the JSON type of a value from ``parse_json_object(tag_json_strings(line))``."""
    first_char = column(value).substr(1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        # A number that overflows a double is returned as a quoted "Infinity".
        .when(first_char.isin(*'-0123456789"'), "number")
        .otherwise("string")
    )
