"""Parse records and fields from CSV file contents stored in a string column.

``from_csv`` parses a single record with a known field count. Delivered files contain many records
whose field counts need to be validated, so they are split with two regexes instead. All quantifiers
are possessive, so matching takes linear time and constant stack space on values of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    try_validate_utf8,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z|\A{BYTE_ORDER_MARK}){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED}\z'
# Text after a closing quote is malformed, but is kept to avoid data loss.
_CONTENT_AFTER_COMMA = rf',"?+((?<="){_QUOTED}(?:"[^,]++)?+|[^,]*+)'

# Strict variants: quotes must enclose the whole field, and a lone CR must be quoted.
_STRICT_FIELD = rf'(?>"{_QUOTED}"|[^",\r\n]*+)'
_STRICT_FIELDS = rf"\A{BYTE_ORDER_MARK}?+(?:{_STRICT_FIELD},)*+"
_STRICT_UNCLOSED_QUOTE = rf'{_STRICT_FIELDS}"{_QUOTED}\z'
_STRICT_RECORD = (
    rf"\A{BYTE_ORDER_MARK}?+({_STRICT_FIELD}(?:,{_STRICT_FIELD})*+)(?:\r?\n)?+\z"
)

# Parser states: start of field, in unquoted text, and in quotes. Each is encoded as a prefix that
# puts the parser in that state. The state right after a closing quote equals start of field.
PARSER_STATES = ("", "x", '"')
_IN_QUOTES = r'"[^"]*+"'
_UNQUOTED = r'(?!")[^,\n]*+'


def records(text: Column) -> Column:
    """Split a file into records, including the header, skipping empty lines and a leading BOM.

    An unquoted LF or CRLF ends a record. An unclosed quote extends to the end of the file.
    """
    return regexp_extract_all(text, lit(_RECORD), 0)


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field. Only a field's leading quote opens one."""
    return (concat(lit('"'), line) if begins_in_quotes else line).rlike(_UNCLOSED_QUOTE)


def state_after(state: Column, text: Column) -> Column:
    """Return the state in ``PARSER_STATES`` reached by parsing ``text`` from ``state``."""
    state_pattern = rf"(?s)\A(?:{_IN_QUOTES}|{_UNQUOTED}[,\n])*+(.?)"
    return regexp_replace(
        regexp_extract(concat(state, text), state_pattern, 1), '[^"]', "x"
    )


def first_record_boundary(state: Column, text: Column) -> Column:
    """Return the offset just past the first unquoted line feed, or null if there is none."""
    rest_of_record = rf"\A(?:{_IN_QUOTES}|{_UNQUOTED},)*+{_UNQUOTED}\n"
    return length(regexp_substr(concat(state, text), lit(rest_of_record))) - length(
        state
    )


def quote_roles(line: Column) -> dict[str, Column]:
    """Flag where a line, without its line feed, can appear in a well-formed multiline record.

    ``opens`` means it can be the first line, ``closes`` means it can be the last line, and
    ``stops`` means it cannot be a middle line.
    """
    has_quote = line.contains('"')
    continuation = concat(lit('"'), line)
    return {
        "opens": has_quote & line.rlike(_STRICT_UNCLOSED_QUOTE),
        "stops": has_quote & ~continuation.rlike(_STRICT_UNCLOSED_QUOTE),
        "closes": has_quote
        & continuation.rlike(rf"{_STRICT_FIELDS}{_STRICT_FIELD}\r?\z"),
    }


def parse_strict_record(text: Column) -> Column:
    """Return ``escaped_fields`` if the text is exactly one RFC 4180 record in UTF-8, else null.

    A byte order mark and a line ending are allowed. An empty line does not count as a record.
    """
    record = regexp_extract(try_validate_utf8(text), _STRICT_RECORD, 1)
    return escaped_fields(nullif(record, lit("")))


def escaped_fields(record: Column) -> Column:
    """Split a record into fields and strip their outer quotes. Inner quotes remain doubled."""
    return regexp_extract_all(concat(lit(","), record), lit(_CONTENT_AFTER_COMMA), 1)


def unescaped(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``escaped_fields``. Empty fields become null."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def field_value(fields: Column, index: Column | int) -> Column:
    """Return the unescaped field at a zero-based index, or null if it is empty or missing."""
    return unescaped(get(fields, index))


def header(text: Column) -> Column:
    """Return the fields of a file's first record, or an empty array if it has no records."""
    first_record = nullif(regexp_extract(text, _RECORD, 0), lit(""))
    return coalesce(escaped_fields(first_record), array().cast("array<string>"))
