"""Reading fields out of one JSON text per row, with the validation the jobs need.

Each message is parsed once into a VARIANT; every field is then read from that
binary value without re-parsing. Presence and JSON type are checked on the
variant itself so that a missing key, an explicit null, a number and a string
holding digits can be told apart, which the text of ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeguard.functions.values import DIGITS_PATTERN, PLAIN_DECIMAL_PATTERN

# JSON text of a number as rendered by to_json on a variant scalar.
_JSON_INTEGER = r"^-?[0-9]+$"
_JSON_NUMBER = r"^-?[0-9]"
_JSON_DIGIT_STRING = '^"' + DIGITS_PATTERN[1:-2] + r'"\z'
_JSON_DECIMAL_STRING = '^"' + PLAIN_DECIMAL_PATTERN[1:-2] + r'"\z'


def parse_document(value: Column) -> Column:
    """Parse JSON text, wrapped in a list, to a VARIANT, or null when it is not valid JSON.

    The parser stops after the first value and ignores what follows. Inside a list,
    most text after the value breaks the JSON or adds an element.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def is_json_object(value: Column, doc: Column) -> Column:
    """True when the text parsed and is one JSON object with nothing after it."""
    # Only text after the value that starts with a bracket could close the list early.
    wrapped = F.try_parse_json(F.concat(F.lit('{"a":'), value, F.lit("}")))
    return (
        doc.isNotNull()
        & F.coalesce(value.rlike(r"^\s*\{"), F.lit(False))
        & F.coalesce(value.rlike(r"\}\s*$"), F.lit(False))
        & F.variant_get(doc, "$[1]", "variant").isNull()
        & F.when(value.rlike(r"\}\s*\]"), wrapped.isNotNull()).otherwise(F.lit(True))
    )


def field(doc: Column, key: str) -> Column:
    """The raw variant of one top-level key; SQL null when the key is absent."""
    return F.variant_get(doc, f"$[0].{key}", "variant")


def texts(doc: Column, keys) -> Column:
    """Several fields as text, read in one pass: strings verbatim, numbers as written, JSON null and absent keys as null."""
    return F.try_variant_get(doc, "$[0]", f"struct<{', '.join(f'{k}: string' for k in keys)}>")


def has_all_fields(doc: Column, read: Column, keys) -> Column:
    """True when every key is there; only where ``read``, the ``texts``, has a null is the document asked."""
    present = [read[k].isNotNull() | field(doc, k).isNotNull() for k in keys]
    out = present[0]
    for p in present[1:]:
        out = out & p
    return out


def _json_text(doc: Column, key: str) -> Column:
    return F.to_json(field(doc, key))


def is_id(doc: Column, read: Column, key: str) -> Column:
    """An id is a JSON integer or a string of ASCII digits.

    Digits-only text is valid whichever JSON type it came from; only other text
    (a negative number, say) needs the JSON rendering to tell a number from a string.
    """
    j = _json_text(doc, key)
    typed = F.coalesce(j.rlike(_JSON_INTEGER) | j.rlike(_JSON_DIGIT_STRING), F.lit(False))
    return F.when(F.coalesce(read[key].rlike(DIGITS_PATTERN), F.lit(False)), F.lit(True)).otherwise(typed)


def is_money(doc: Column, read: Column, key: str) -> Column:
    """Money is a JSON number or a string holding a plain decimal number.

    Text in plain decimal form is valid whichever JSON type it came from; only
    other text (an exponent, say) needs the JSON rendering.
    """
    j = _json_text(doc, key)
    typed = F.coalesce(j.rlike(_JSON_NUMBER) | j.rlike(_JSON_DECIMAL_STRING), F.lit(False))
    plain = F.coalesce(read[key].rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
    return F.when(plain, F.lit(True)).otherwise(typed)


def first_failure(checks) -> Column:
    """Name of the first failing check, or null when every check passes.

    ``checks`` is an ordered sequence of (reason, passes) pairs.
    """
    expr = None
    for reason, passes in checks:
        cond = ~F.coalesce(passes, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr
