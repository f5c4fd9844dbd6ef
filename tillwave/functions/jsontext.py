"""Strict checks on JSON text, using Spark's variant type.

``from_json`` forgives too much for a strict reader: it returns a struct of
nulls for broken text, ignores unknown fields and turns a number into a
string.  Parsing into a VARIANT keeps the JSON types, so the shape of a
document can be checked exactly: which fields it has and the type of each.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def parse(text: Column) -> Column:
    """VARIANT of the text, or null for broken JSON, empty text or duplicate keys.

    The parser stops after the first value.  Text behind it is found by parsing
    the text inside a list and inside an object: nothing but a single value
    fits both.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    one_value = F.coalesce(F.try_variant_get(in_list, "$[1]", "variant").isNull(), F.lit(True))
    return F.when(in_list.isNotNull() & in_object.isNotNull() & one_value, F.try_parse_json(text))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def object_keys(text: Column) -> Column:
    """Field names of a JSON object (null for anything else)."""
    return F.json_object_keys(text)


@F.pandas_udf(BooleanType())
def is_object_text(texts: pd.Series) -> pd.Series:
    """Whether each text is one JSON object by the letter of RFC 8259, which lets names repeat; false for null."""
    def check(text: str | None) -> bool:
        try:
            return text is not None and isinstance(json.loads(text, parse_constant=_refuse, parse_int=str, parse_float=str), dict)
        except (ValueError, RecursionError):
            return False

    return texts.map(check).astype(bool)


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON value")
