"""Strict, case-sensitive JSON parsing with built-in Spark expressions.

Exchange payloads use keys that differ only by case (``t``/``T``), encode numbers as strings, and
distinguish missing keys from null values. Parsing fields as strings with ``from_json`` is several
times faster than using the variant type but loses the last two distinctions. Fields are therefore
parsed as strings, and the document is reparsed as a variant only for the rare ambiguous rows.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    map_keys,
    map_values,
    transform,
    when,
)

from ticklake.functions.text import finite_number

# The ``to_json`` output for null, false, zero and empty values.
FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_SENTINEL_KEY = secrets.token_hex(8)


def parse_json(text: Column | str, ddl_type: str) -> Column:
    """Parse ``text`` as ``ddl_type``; return null unless it is exactly one JSON value of that type.

    Spark ignores content after the first value and returns partial results for malformed input.
    To detect this, the input is wrapped as the first field of a two-field object. The second field
    has a random sentinel key, which exposes input that closes the object early or injects fields.
    """
    suffix = f',"{_SENTINEL_KEY}":null}}}}'
    wrapped = concat(lit('{"members":{"text":'), text, lit(suffix))
    parsed = from_json(
        wrapped,
        f"members map<string, {ddl_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        has_expected_keys = map_keys(wrapper["members"]) == lit(["text", _SENTINEL_KEY])
        return when(
            has_expected_keys & wrapper["corrupt"].isNull(),
            map_values(wrapper["members"])[0],
        )

    # Bind the result to a lambda variable via a one-element array so the JSON is parsed only once.
    return transform(array(parsed), unwrap)[0]


class JsonObject:
    """Typed accessors for the fields of the JSON object in the string column ``source``.

    ``keys`` are parsed as strings. ``typed_keys`` retain their JSON type, for fields where numbers
    must be distinguished from numeric strings on every row. Store ``parsed()`` in the column named
    by ``self.column`` before using any other method.
    """

    def __init__(
        self, source: str, keys: Sequence[str] = (), typed_keys: Sequence[str] = ()
    ):
        self.source = source
        self.column = f"_{source}_members"
        self._kinds = dict.fromkeys(keys, "string") | dict.fromkeys(
            typed_keys, "variant"
        )
        self._fields = {key: f"member_{index}" for index, key in enumerate(self._kinds)}

    def parsed(self) -> Column:
        """Parse into a struct, renaming fields because Spark resolves names case-insensitively."""
        source_ddl = ", ".join(
            f"`{key}`: {ddl_type}" for key, ddl_type in self._kinds.items()
        )
        renamed_ddl = ", ".join(
            f"{self._fields[key]}: {ddl_type}" for key, ddl_type in self._kinds.items()
        )
        return parse_json(self.source, f"struct<{source_ddl}>").cast(
            f"struct<{renamed_ddl}>"
        )

    def is_malformed(self) -> Column:
        """Return true if the source is not exactly one valid JSON object."""
        return isnull(self.column)

    def text(self, key: str) -> Column:
        """Return a string field's value, or the JSON of any other type; null if null or missing."""
        return col(self._member(key))

    def is_string_or_absent(self, key: str) -> Column:
        """Return whether the field is a string or is missing. A JSON null returns false."""
        field = self._member(key)
        # Booleans are the only non-string values whose parsed text starts with a letter.
        starts_with_letter = (
            f"({field} BETWEEN 'A' AND 'Z~' OR {field} BETWEEN 'a' AND 'z~')"
        )
        return expr(
            f"""CASE WHEN {starts_with_letter} AND {field} NOT IN ('true', 'false') THEN true
                     ELSE coalesce(schema_of_variant({self._reparsed(key)}) = 'STRING', true) END"""
        )

    def amount(self, key: str, if_absent: str = "NULL") -> Column:
        """Parse a finite number or numeric string as a double. ``if_absent`` is a SQL expression."""
        return coalesce(
            finite_number(self._member(key)), expr(self._absent(key, if_absent))
        )

    def integer(self, key: str, if_absent: str = "NULL") -> Column:
        """Parse an integer string, or truncate a JSON number, to a bigint; null on overflow."""
        return expr(f"""coalesce(try_cast({self._member(key)} AS bigint),
                         {self._number(key, "bigint")},
                         {self._absent(key, if_absent)})""")

    def flag(self, key: str) -> Column:
        """Return whether the field is ``true``, the string ``"true"`` or a non-zero number."""
        field = self._member(key)
        return expr(f"""CASE WHEN {field} = 'true' THEN true
                     WHEN {field} = 'false' OR {field} IS NULL THEN false
                     ELSE coalesce({self._number(key, "double")} != 0, false) END""")

    def first_integer(self, *typed_keys: str) -> Column:
        """Return the first non-zero JSON integer among the given fields."""
        candidates = (
            f"nullif(CASE schema_of_variant({field}) WHEN 'BIGINT' THEN {field}::bigint END, 0)"
            for field in map(self._member, typed_keys)
        )
        return expr(f"coalesce({', '.join(candidates)})")

    def first_set(self, *typed_keys: str) -> Column:
        """Return the JSON of the first given field that is present and truthy."""
        falsy_literals = ", ".join(f"'{value}'" for value in FALSY_JSON_VALUES)
        candidates = ", ".join(f"to_json({self._member(key)})" for key in typed_keys)
        return expr(
            f"get(filter(array({candidates}), json -> json NOT IN ({falsy_literals})), 0)"
        )

    def _member(self, key: str) -> str:
        return f"{self.column}.{self._fields[key]}"

    def _reparsed(self, key: str) -> str:
        return f"try_variant_get(try_parse_json({self.source}), '$.{key}')"

    def _absent(self, key: str, default: str) -> str:
        return f"CASE WHEN {self._reparsed(key)} IS NULL THEN {default} END"

    def _number(self, key: str, ddl_type: str) -> str:
        value = self._reparsed(key)
        return (
            f"CASE WHEN schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' "
            f"THEN try_cast({value} AS {ddl_type}) END"
        )
