"""Parse JSON-array text into its elements and key/value pairs.

Spark's JSON reader re-serializes numbers (``29.40`` becomes ``29.4``) and
cannot give an object's keys with their raw values in document order, so the
parse runs as an Arrow UDF.  Its output is a plain array of
structs; exploding, filtering and aggregating stay in Spark.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_TYPE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
# valid: data is a well-formed JSON array; elements: one entry per array element,
# null for a non-object element, the key/value pairs of an object otherwise.
PARSED_TYPE = T.StructType([T.StructField("valid", T.BooleanType()),
                            T.StructField("elements", T.ArrayType(T.ArrayType(PAIR_TYPE)))])


# Half of a surrogate pair stands for no character and has no UTF-8 form.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _readable(text: str) -> str:
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


class _Number(str):
    """A JSON number kept as the text it was written with."""


class _Object(list):
    """A JSON object kept as its (key, value) pairs in document order."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _as_json(value) -> str:
    if isinstance(value, _Object):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _as_json(v) for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_as_json(v) for v in value) + "]"
    if isinstance(value, _Number):
        return str(value)
    return json.dumps(value, ensure_ascii=False)


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return _readable(str(value))
    return _readable(_as_json(value))


def parse_array_text(text):
    """(valid, elements) for one text; elements as in ``PARSED_TYPE``.  Half of
    a surrogate pair is read as U+FFFD.  Text that nests too deep to be parsed
    (some thousand levels) counts as invalid."""
    if text is None:
        return False, None
    try:
        doc = json.loads(text, object_pairs_hook=_Object, parse_int=_Number,
                         parse_float=_Number, parse_constant=_reject_constant)
        if not isinstance(doc, list) or isinstance(doc, _Object):
            return False, None
        return True, [[{"key": _readable(k), "value": _as_text(v)} for k, v in element]
                      if isinstance(element, _Object) else None for element in doc]
    except (ValueError, RecursionError):
        return False, None


_PARSED_ARROW = pa.struct([("valid", pa.bool_()), ("elements", pa.list_(pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))))])
# Texts whose parsed form is held as Python objects at a time.
_PARSED_AT_ONCE = 500


@F.arrow_udf(PARSED_TYPE)
def _parse_json_arrays(texts: pa.Array) -> pa.Array:
    parts = [pa.array([dict(zip(("valid", "elements"), parse_array_text(text))) for text in texts[i:i + _PARSED_AT_ONCE].to_pylist()], _PARSED_ARROW)
             for i in range(0, len(texts), _PARSED_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], _PARSED_ARROW)


def parse_json_array(text) -> Column:
    """Struct ``valid`` / ``elements`` for a column of JSON-array text."""
    return _parse_json_arrays(F.col(text) if isinstance(text, str) else text)
