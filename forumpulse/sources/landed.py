"""Parse and validate API records landed as JSON lines, some of which may be malformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from forumpulse import schemas
from forumpulse.functions.json_values import (
    STRICT_JSON,
    is_json_object,
    try_cast_variant,
)
from forumpulse.functions.times import from_epoch_seconds
from forumpulse.kinds import ContentKind
from forumpulse.sources.screening import ValidationResult, validate_records


def record_schema(kind: ContentKind) -> StructType:
    """Build the nested record schema. Leaf fields are variants so that their JSON types can be checked."""
    field_types = {}
    for field in kind.record_fields:
        name, _, nested_name = kind.member(field.name).partition(".")
        field_types[name] = (
            schemas.struct(**{nested_name: VariantType()})
            if nested_name
            else VariantType()
        )
    return schemas.struct(**field_types)


def parse_lines(kind: ContentKind, lines_df: DataFrame) -> DataFrame:
    """Parse the lines of one content kind, adding ``is_valid`` and the store's columns.

    A line is valid if it is a single JSON object; otherwise all parsed columns are null. A field that is
    missing or has the wrong type becomes null without invalidating the rest of the line.
    """

    def parse_field(field: StructField) -> Column:
        variant_col = F.col(f"record.{kind.member(field.name)}")
        if field.name == "api_timestamp":
            return from_epoch_seconds(try_cast_variant(variant_col, schemas.DOUBLE))
        return try_cast_variant(variant_col, field.dataType)

    record = F.when(
        F.col("is_valid"), F.from_json("payload", record_schema(kind), STRICT_JSON)
    )
    return (
        lines_df.filter(F.col("kind") == kind.name)
        .withColumn("is_valid", is_json_object(F.col("payload")))
        .withColumn("record", record)
        .withColumns({field.name: parse_field(field) for field in kind.record_fields})
        .drop("record")
    )


def validate_lines(
    kind: ContentKind, parsed_df: DataFrame, tracked_forums: DataFrame
) -> ValidationResult:
    """Validate parsed lines with the same rules as API pulls. Malformed lines are rejected as ``invalid``."""
    result = validate_records(
        parsed_df,
        forum=F.col("subreddit"),
        time=F.col("api_timestamp"),
        flat_columns=[
            F.col("line_no").alias("record_no"),
            *(field.name for field in kind.record_fields),
        ],
        tracked_forums=tracked_forums,
    )
    reason = F.when(F.col("is_valid"), F.col("reason")).otherwise("invalid")
    return ValidationResult(
        result.judged.withColumn("reason", reason), result.flat_columns
    )
