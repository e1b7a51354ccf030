"""Strict parsing of individual JSON lines and CSV records, and of their score and timestamp fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN = rf'{_JSON_STRING}|[^"\[\]{{}},]++|.'
_JSON_MEMBER = rf"(?s)\A\s*+({_JSON_STRING})\s*+:\s*+(.*\S)"
# Matches the start of a value that the parser may reformat: an object, an array, or a number such as 3.10 or -0.
_REFORMATTED_VALUE_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?\d++[.eE])'
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def parse_json_line(line: Column, members: Sequence[str] | None = None) -> Column:
    """Parse a line for :func:`json_object`, reading the given members as a struct of strings, or all members as a map.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped in an array with
    its checksum as a second, sentinel element, which parses intact only if the line is exactly one complete value.
    """
    fields = ",".join(f"`{name}`:string" for name in (*(members or ()), "_checksum"))
    entry_type = "map<string,string>" if members is None else f"struct<{fields}>"
    wrapped_json = F.concat(
        F.lit('{"entries":['),
        line,
        F.lit(',{"_checksum":"'),
        _checksum(line),
        F.lit('"}]}'),
    )
    return F.from_json(
        wrapped_json, f"entries array<{entry_type}>, error string", _STRICT_JSON
    )


def json_object(line: Column, parsed: Column) -> Column:
    """Return the members of a parsed line, or null unless the line is exactly one complete JSON object."""
    entries = parsed["entries"]
    is_valid = parsed["error"].isNull() & (
        F.get(entries, 1)["_checksum"] == _checksum(line)
    )
    return F.when(is_valid, F.get(entries, 0))


def extract_raw_members(line: Column) -> Column:
    """Extract the ``name`` and raw ``text`` of each top-level member of a valid JSON object.

    The line is split on commas outside strings and nested values. Returns null if parsing would not reformat any value.
    """

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        starts_member = token.isin("{", ",") & (depth == 1)
        ends_member = token.isin("}", ",") & (state["depth"] == 1)
        member = line.substr(state["start"], state["at"] - state["start"])
        return F.struct(
            depth.alias("depth"),
            (state["at"] + F.length(token)).alias("at"),
            F.when(starts_member, state["at"] + 1)
            .otherwise(state["start"])
            .alias("start"),
            F.when(ends_member, F.concat(state["members"], F.array(member)))
            .otherwise(state["members"])
            .alias("members"),
        )

    def split_member(member: Column) -> Column:
        name, text = (F.regexp_extract(member, _JSON_MEMBER, group) for group in (1, 2))
        return F.struct(F.get_json_object(name, "$").alias("name"), text.alias("text"))

    initial_state = F.expr(
        "struct(0 AS depth, 1 AS at, 1 AS start, CAST(array() AS array<string>) AS members)"
    )
    members = F.aggregate(
        F.regexp_extract_all(line, F.lit(_JSON_TOKEN), 0), initial_state, consume_token
    )["members"]
    return F.when(
        line.rlike(_REFORMATTED_VALUE_PATTERN), F.transform(members, split_member)
    )


def json_text(members: Column, raw_members: Column, name: str) -> Column:
    """Return a :func:`json_object` member as text. Strings are unescaped; other non-null values are kept verbatim."""
    raw_text = F.try_element_at(
        F.filter(raw_members, lambda member: member["name"] == name), F.lit(-1)
    )["text"]
    return F.when(
        members[name].isNotNull() & ~raw_text.startswith('"'), raw_text
    ).otherwise(members[name])


def _checksum(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def is_csv_record(record: Column) -> Column:
    """Check that every quote encloses a whole field or is doubled inside one. ``from_csv`` tolerates bad quoting."""
    field_pattern = f'(?:{_QUOTED_FIELD}|[^",]*+)'
    return record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def csv_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, keeping their enclosing quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_QUOTED_FIELD}|[^,]*+),"), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def strict_int(text: Column) -> Column:
    """Parse an integer of one to nine digits with an optional minus sign. Return null for anything else."""
    return F.when(text.rlike(r"\A-?\d{1,9}\z"), text.try_cast("int"))


def strict_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with a space or ``T`` separator. Return null otherwise."""
    return F.when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )
