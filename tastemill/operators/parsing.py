"""Parse comma-separated lines into typed rows.

Lines are split on every comma, with no quote handling. Trailing empty fields are dropped and extra
fields are ignored. A line is *well-formed* if every field is then present and valid for its type:

* integer: an optional sign and ASCII digits, unpadded and within the type's range;
* number: a finite decimal, optionally padded;
* text: any value, trimmed.

All operations support both batch and streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tastemill import schemas
from tastemill.functions import text

_REJECTION_REASONS = {
    "user_id": "bad_id",
    "item_id": "bad_id",
    "rating": "bad_rating",
    "ts": "bad_ts",
}


def _get_field_pattern(field: StructField) -> str:
    if field.dataType == StringType():
        return "[^,]*+"
    return (
        text.PADDED_DECIMAL_PATTERN
        if field.dataType == DoubleType()
        else text.INTEGER_PATTERN
    )


def _cast_field(raw: Column, field: StructField) -> Column:
    """Cast a value that matches the field's pattern, returning null if it is out of range."""
    if field.dataType == StringType():
        return text.strip(raw)
    value = raw.try_cast(field.dataType.simpleString())
    return (
        F.when(F.abs(value) < float("inf"), value)
        if field.dataType == DoubleType()
        else value
    )


@dataclass(frozen=True)
class LineFormat:
    """Schema and parser for one file type, read as rows of ``line_no`` and ``value``."""

    file: str
    schema: StructType

    @property
    def _line_pattern(self) -> str:
        *leading, last = map(_get_field_pattern, self.schema)
        non_empty_lookahead = "(?=,*+[^,])"
        return rf"\A{','.join(leading)},{non_empty_lookahead}{last}(?:,|\z)"

    def inspect(self, lines: DataFrame) -> DataFrame:
        """Return every line with its typed fields and a ``well_formed`` flag."""
        line = F.col("value")
        fields = F.when(
            line.rlike(self._line_pattern), F.split(line, ",", len(self.schema) + 1)
        )
        typed_cols = [
            _cast_field(F.get("fields", i), field).alias(field.name)
            for i, field in enumerate(self.schema)
        ]
        all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in self.schema.names)
        # inline() blocks predicate pushdown, so each line is matched and split only once.
        return (
            lines.select("line_no", "value", fields.alias("fields"))
            .select("line_no", "value", F.inline(F.array(F.struct(*typed_cols))))
            .withColumn("well_formed", F.expr(all_non_null))
        )

    def verdicts(self, lines: DataFrame) -> DataFrame:
        """Run :meth:`inspect`, keeping raw text only for malformed lines to save storage."""
        return self.inspect(lines).withColumn(
            "value", F.expr("if(well_formed, NULL, value)")
        )

    def accepted(self, inspected: DataFrame) -> DataFrame:
        """Select ``line_no`` and the typed fields of the well-formed rows from :meth:`inspect`."""
        return inspected.filter("well_formed").select("line_no", *self.schema.names)

    def rejected(self, inspected: DataFrame) -> DataFrame:
        """Return ``file``, ``line_no``, ``value`` and the first ``reason`` per malformed line."""
        reason = F.when(F.size("fields") < len(self.schema), "too_few_fields")
        for i, field in enumerate(self.schema):
            if field.dataType != StringType():
                raw = F.get("fields", i)
                is_invalid = (
                    ~text.matches(raw, _get_field_pattern(field))
                    | _cast_field(raw, field).isNull()
                )
                reason = reason.when(is_invalid, _REJECTION_REASONS[field.name])
        return (
            inspected.filter("NOT well_formed")
            .withColumn("fields", text.split_fields(F.col("value")))
            .select(
                F.lit(self.file).alias("file"),
                "line_no",
                "value",
                reason.alias("reason"),
            )
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into ``line_no`` and typed fields, dropping malformed lines."""
        return self.accepted(self.inspect(lines))


ITEM_LINE_FORMAT = LineFormat("items", schemas.CATALOGUE)
RATING_LINE_FORMAT = LineFormat("ratings", schemas.RATINGS)
TAG_LINE_FORMAT = LineFormat("tags", schemas.ITEM_TAGS)


def repair_comma_names(item_lines: DataFrame) -> DataFrame:
    """Parse item lines, reconstructing names that contain commas.

    A line is repaired if it has too many fields and ends in a numeric ``members`` count. The first
    field is the id, the last four are the trailing columns, and the rest are joined as the name.
    """
    trailing_cols = schemas.ITEM_FIELDS[1:]
    name_parts = F.slice("fields", 2, F.size("fields") - 1 - len(trailing_cols))
    repaired_fields = {"name": text.unquote(text.strip(F.array_join(name_parts, ",")))}
    for i, column in enumerate(trailing_cols):
        repaired_fields[column] = text.strip(
            F.try_element_at("fields", F.lit(i - len(trailing_cols)))
        )
    has_extra_fields = F.size("fields") > len(schemas.CATALOGUE)

    lines = (
        ITEM_LINE_FORMAT.inspect(item_lines)
        .filter("well_formed")
        .withColumn("fields", text.split_fields(F.col("value")))
        .withColumn(
            "repaired",
            has_extra_fields & text.matches(repaired_fields["members"], "[0-9]+"),
        )
    )
    columns = [
        F.when(F.col("repaired"), value).otherwise(F.col(column)).alias(column)
        for column, value in repaired_fields.items()
    ]
    return lines.select("line_no", "item_id", *columns, "repaired")
