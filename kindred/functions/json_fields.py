"""Fields of raw JSON request and feedback bodies.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (malformed text gives NULL).  A
variant keeps an absent member (SQL NULL) apart from a JSON ``null`` (a variant null), which the
helpfulness rule needs; ``from_json`` with a struct schema would merge the two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column | str) -> Column:
    """The body as a VARIANT, or NULL when it is not one valid JSON value.

    The parser stops after the first value and ignores what follows.  Text after the value can't be
    valid both inside an array and as an object's member, so the body is tried in both places."""
    b = F.col(body) if isinstance(body, str) else body
    as_member = F.try_parse_json(F.concat(F.lit('{"body":'), b, F.lit("}")))
    as_item = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    return F.when(as_member.isNotNull(), F.variant_get(as_item, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (false for arrays, scalars and NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, name: str) -> Column:
    """The member ``name`` of an object as a VARIANT; SQL NULL when the member is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def member_text(v: Column, name: str, missing: Column, body: str | None = None) -> Column:
    """A member as text: a JSON string decoded exactly, another value as compact JSON text (in the order
    and spelling of the column ``body``, if one is named), and ``missing`` when the member is absent or JSON null."""
    m = member(v, name)
    return (
        F.when(m.isNull() | F.is_variant_null(m), missing)
        .when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))
        .otherwise(F.to_json(m) if body is None else F.get_json_object(body, f"$.{name}"))
    )


def truthy_member(v: Column, name: str, absent: bool = True) -> Column:
    """Truthiness of a member as a script would judge it: JSON false, null, numeric zero, '',
    [] and {} are false; every other value is true, including the strings "false" and "no".
    An absent member gives ``absent``."""
    m = member(v, name)
    kind = F.schema_of_variant(m)
    return (
        F.when(m.isNull(), F.lit(absent))
        .when(F.is_variant_null(m), F.lit(False))
        .when(kind == "BOOLEAN", F.variant_get(m, "$", "boolean"))
        .when(kind == "STRING", F.variant_get(m, "$", "string") != "")
        .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), ~F.to_json(m).isin("[]", "{}"))
        .otherwise(F.coalesce(F.try_variant_get(m, "$", "double") != 0, F.lit(True)))
    )
