"""Bytes, text and JSON helpers for feed payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Binary column as text, or NULL when the bytes are not valid UTF-8.

    A plain cast never fails on bad bytes, so validity is checked first;
    ``decode`` would stop the whole job instead.
    """
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_values(text: Column) -> Column:
    """All JSON values of a text that holds them separated by commas; NULL when it holds anything else.

    Parsed as a list, so text behind a complete value makes the whole unreadable.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")


def only_object(text: Column, values: Column) -> Column:
    """The JSON object that ``text`` is, from its ``json_values``; NULL when it is anything else."""
    return F.when((F.size(values) == 1) & text.rlike(r"^\s*\{"), F.get(values, 0))


def any_field(parsed: Column, name: str) -> Column:
    """A scalar field of an object as text, NULL when it is missing or null."""
    return F.try_variant_get(parsed, f"$.{name}", "string")


def text_field(parsed: Column, name: str) -> Column:
    """A field of an object that is text; NULL when it is missing or anything else."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
    return F.when(kind == "STRING", any_field(parsed, name))


def number(text: Column) -> Column:
    """Decimal number text as a double; NULL for hexadecimal, suffixed, named and padded forms."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def level_key(product_id: Column, side: Column, price: Column) -> Column:
    """Message key ``PRODUCT-SIDE-PRICE`` with the price text as sent.

    ``concat`` keeps NULL when a part is missing, unlike ``concat_ws``.
    """
    return F.concat(product_id, F.lit("-"), side, F.lit("-"), price)


def product_from_key(key_text: Column) -> Column:
    """Product id of a message key; product ids contain ``-`` themselves."""
    return F.regexp_extract(key_text, r"^(.*)-(?i:buy|sell)-", 1)
