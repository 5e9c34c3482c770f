"""Turn delivered export lines into the typed twelve-field catalog row.

All parsing is built from Spark's own string and array expressions, so it runs inside whole-stage
code generation next to the scan, with no Python in the data path.

Two splitting rules exist:

* ``naive`` — the rule the stored catalogs were loaded with: every comma ends a field and quotes
  are ordinary characters, so a quoted title holding a comma is cut short and later fields shift.
* ``quoted`` — a field starting with a double quote runs to the next quote that is not doubled and
  is followed by a comma or the end of the line; inside it commas and pipes are text, a doubled
  quote stands for one quote and the wrapping quotes are removed. A quote that never closes takes
  the rest of the line.

Typing is the same for both: ``\\N`` is NULL, missing trailing fields are NULL, fields past the
twelfth are dropped, arrays split at every ``|`` (an empty field is an empty array, an item ``\\N``
is NULL), ``date_added`` must be a valid ``yyyy-MM-dd`` date and ``release_year`` an optional sign
plus ASCII digits within int range; anything else is NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import CATALOG_COLUMNS

NULL_MARKER = "\\N"
N_FIELDS = len(CATALOG_COLUMNS)

# A line's trailing carriage return; \z so that only the very last character can match.
_TRAILING_CR = "\r\\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INT_SHAPE = r"^[+-]?[0-9]+\z"

# One field of a quoted line, anchored at the line start or just after a comma and ending before
# a comma or the line end: a closed quoted field, a quote that never closes (the rest of the
# line), or an unquoted field. Possessive runs keep the scan linear in the line length.
QUOTED_FIELD_PATTERN = r'(?:(?<=,)|\A)(?:"(?>[^"]++|""|"(?!,|\z))*+"(?=,|\z)|"(?s:.*)|[^,]*+)(?=,|\z)'
# A whole field that is a closed quoted field.
_CLOSED_FIELD = r'^"(?>[^"]++|""|"(?!,|\z))*+"\z'


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return; nothing else is trimmed."""
    return F.regexp_replace(line, _TRAILING_CR, "")


def naive_fields(line: Column) -> Column:
    """Cut a line at every comma, keeping empty fields at the end."""
    return F.split(strip_carriage_return(line), ",", -1)


def quoted_raw_fields(line: Column) -> Column:
    """Cut a line into fields honouring double-quoted fields, quotes still on: one regex scan."""
    return F.regexp_extract_all(strip_carriage_return(line), F.lit(QUOTED_FIELD_PATTERN), F.lit(0))


def unquote(raw_field: Column, index: Column, n_fields: Column) -> Column:
    """A raw field without its wrapping quotes, a doubled quote read as one.

    A quote that never closes can only be the last field, so only that one is checked again.
    """
    closed = (index < n_fields - 1) | raw_field.rlike(_CLOSED_FIELD)
    body = F.when(closed, F.substr(raw_field, F.lit(2), F.length(raw_field) - 2)).otherwise(
        F.substr(raw_field, F.lit(2))
    )
    return F.when(raw_field.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(raw_field)


def quoted_fields(line: Column) -> Column:
    """Cut a line into fields honouring double-quoted fields; quotes are removed and unescaped."""
    raw = quoted_raw_fields(line)
    n = F.size(raw)
    return F.transform(raw, lambda f, i: unquote(f, i, n))


def field(fields: Column, index: int, quoted: bool = False) -> Column:
    """The field at a 0-based position: NULL when missing or exactly ``\\N``. With ``quoted``,
    ``fields`` holds raw quoted fields and this one is unquoted first."""
    value = F.get(fields, index)
    if quoted:
        value = unquote(value, F.lit(index), F.size(fields))
    return F.when(value != NULL_MARKER, value)


def to_string_array(value: Column) -> Column:
    """Split an array field at every pipe; '' is the empty array and an item ``\\N`` is NULL."""
    items = F.split(value, r"\|", -1)
    return F.when(value == "", F.array().cast("array<string>")).otherwise(
        F.transform(items, lambda item: F.when(item != NULL_MARKER, item))
    )


def to_date_strict(value: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date, else NULL."""
    return F.when(value.rlike(_DATE_SHAPE), F.try_to_date(value, "yyyy-MM-dd"))


def to_int_strict(value: Column) -> Column:
    """An optional sign plus ASCII digits within int range, else NULL."""
    return F.when(value.rlike(_INT_SHAPE), value.try_cast("int"))


def typed_catalog_columns(fields: Column, quoted: bool = False) -> list[Column]:
    """The twelve typed catalog columns from a line's field array, in catalog order. With
    ``quoted``, the array holds raw quoted fields (``quoted_raw_fields``) and only the twelve
    used fields are unquoted, with plain expressions."""
    raw = {name: field(fields, i, quoted) for i, name in enumerate(CATALOG_COLUMNS)}
    typed = {
        "director": to_string_array(raw["director"]),
        "cast": to_string_array(raw["cast"]),
        "country": to_string_array(raw["country"]),
        "description": to_string_array(raw["description"]),
        "date_added": to_date_strict(raw["date_added"]),
        "release_year": to_int_strict(raw["release_year"]),
    }
    return [typed.get(name, raw[name]).alias(name) for name in CATALOG_COLUMNS]


def export_date(source_file: Column) -> Column:
    """The export date of a delivered file: the ``yyyy-MM-dd`` third segment of its path."""
    return to_date_strict(F.split_part(source_file, F.lit("/"), F.lit(3)))


def show_id_of_line(line: Column) -> Column:
    """A line's show id: its text before the first comma, without a trailing carriage return or
    a leading byte-order mark, when it is ``s`` followed by ASCII digits; else NULL.

    Only the text before the first comma is looked at; the rest of the line is never split.
    """
    first = F.regexp_replace(strip_carriage_return(F.substring_index(line, ",", 1)), "^\ufeff", "")
    return F.when(first.rlike(r"^s[0-9]+\z"), first)
