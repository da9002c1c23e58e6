"""JSON text as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """``text`` if it is exactly one JSON object, else null.

    ``from_json`` alone also takes single quotes and ignores what follows the object.
    """
    # In brackets, anything after the object makes the text invalid or a longer array.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one = F.schema_of_variant(listed).rlike("^ARRAY<OBJECT") & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(one, text)
