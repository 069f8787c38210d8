"""Strict JSON parsing for model replies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once, literal_map

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(raw: Column | str, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of strings; null unless ``raw`` is exactly one JSON object.

    Spark stops parsing after the first JSON value and would accept trailing text. To reject it, the reply
    is parsed as the first element of an array whose second element must hold the reply's checksum.
    """
    checksum = F.xxhash64(raw).cast("string")
    wrapped_json = F.concat(
        F.lit("["), raw, F.lit(',{"_checksum":"'), checksum, F.lit('"}]')
    )
    return bind_once(
        F.from_json(
            wrapped_json, f"array<{_build_struct_ddl(fields)}>", _STRICT_JSON_OPTIONS
        ),
        lambda parsed: F.when(
            F.get(parsed, 1)["_checksum"] == checksum, F.get(parsed, 0)
        ),
    )


def parse_json_enum(raw: Column, field: str, allowed: Sequence[str]) -> Column:
    """Parse a single enum field with a few ``allowed`` values, as ``parse_json_object`` would.

    Nearly all such replies are one of a few exact strings, which are looked up in a map to skip parsing.
    """
    known_replies = {
        f'{{"{field}":{space}"{value}"}}': {field: value}
        for value in allowed
        for space in (" ", "")
    }
    return F.coalesce(
        literal_map(known_replies, _build_struct_ddl([field]))[raw],
        parse_json_object(raw, [field]),
    )


def string_field_flags(raw: Column | str, fields: Sequence[str]) -> Column:
    """Return a struct of booleans indicating whether each given top-level field is a JSON string."""
    schema = ", ".join(f"{field} variant" for field in fields)
    return bind_once(
        F.from_json(raw, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: F.struct(
            *(
                F.schema_of_variant(parsed[field]).eqNullSafe("STRING").alias(field)
                for field in fields
            )
        ),
    )


def _build_struct_ddl(fields: Sequence[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{field} string" for field in (*fields, "_checksum"))
        + ">"
    )
