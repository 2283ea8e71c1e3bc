"""JSON tests and extractors for landed bodies and staged results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricemart.schemas import VALUE_TYPE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_array_size(text: str | Column) -> Column:
    """Element count of a JSON array text; NULL for NULL, cut-off or non-array JSON.

    ``from_json`` with an array schema wraps a bare object into a one-element
    array, so it cannot tell arrays from objects; this can.
    """
    c = _col(text)
    # The parser stops at the array's end, so text after it is looked for separately: a last "]"
    # ends the array only if the text does not parse without it.
    trimmed = F.rtrim(c, F.lit(" \t\r\n"))
    size = F.json_array_length(c)
    surplus = trimmed.rlike(r"\]\s*\]$") & F.json_array_length(F.substr(trimmed, F.lit(1), F.length(trimmed) - 1)).isNotNull()
    return F.when(F.endswith(trimmed, F.lit("]")) & ~surplus, size)


def is_json_array(text: str | Column) -> Column:
    return json_array_size(text).isNotNull()


def is_json_object(text: str | Column) -> Column:
    """True when the text is one complete JSON object."""
    return F.json_object_keys(_col(text)).isNotNull()


def first_key(m: Column) -> Column:
    """First key of a map in document order, NULL when the map is NULL or empty."""
    return F.get(F.map_keys(m), 0)


def first_value(m: Column) -> Column:
    return F.get(F.map_values(m), 0)


def result_category_text(result: Column) -> Column:
    """Category id text of one result: first key of the first classification."""
    return first_key(F.get(result["classificacoes"], 0)["categoria"])


def result_value_text(result: Column) -> Column:
    """Value text of one result: first value of the first series, whatever its key."""
    return first_value(F.get(result["series"], 0)["serie"])


def has_result_value(result: Column) -> Column:
    """Whether the first series of one result has any entry."""
    return F.coalesce(F.size(F.get(result["series"], 0)["serie"]) > 0, F.lit(False))


def lenient_number(text: str | Column) -> Column:
    """Value text to a decimal; '...', '-', 'X', empty text and NaN become NULL."""
    return _col(text).try_cast(VALUE_TYPE)


def is_integer_text(text: str | Column, type_name: str = "bigint") -> Column:
    """Decimal digits with an optional sign that fit the type; surrounding white space is allowed."""
    c = _col(text)
    return F.coalesce(c.rlike(r"^\s*[+-]?[0-9]+\s*$") & c.try_cast(type_name).isNotNull(), F.lit(False))


def integer_or_null(text: str | Column, type_name: str = "bigint") -> Column:
    """Integer text to an integer; anything else gives NULL."""
    c = _col(text)
    return F.when(is_integer_text(c), c.try_cast(type_name))


def canonical_json(text: str | Column) -> Column:
    """Text that is equal for equal JSON values: object keys sorted, no
    insignificant whitespace.  Text that does not parse is kept as it is."""
    c = _col(text)
    return F.coalesce(F.to_json(F.try_parse_json(c)), c)
