"""Strict JSON parsing.

By default, ``from_json`` ignores trailing content after the first value and coerces ``12`` into a string column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegerType, StringType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variant type name prefixes accepted for each column type.
_ACCEPTED_VARIANT_TYPES = {
    StringType(): ("STRING",),
    BooleanType(): ("BOOLEAN",),
    IntegerType(): ("BIGINT",),
    DoubleType(): ("DECIMAL", "BIGINT", "DOUBLE"),
}


def is_json_object(line: Column) -> Column:
    """Check whether ``line`` is a single well-formed JSON object with no trailing content. Never returns null.

    The line is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as
    the second element only if the object spans the entire line.
    """
    sentinel = F.xxhash64(line).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        STRICT_JSON,
    )
    return F.coalesce(
        line.rlike(r"\A[ \t\r\n]*\{") & (F.get(elements, 1) == sentinel), F.lit(False)
    )


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a JSON type mismatch or overflow."""
    is_accepted_type = reduce(
        or_,
        map(F.schema_of_variant(value).startswith, _ACCEPTED_VARIANT_TYPES[data_type]),
    )
    return F.when(
        is_accepted_type, F.try_variant_get(value, "$", data_type.simpleString())
    )
