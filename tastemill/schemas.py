"""Input table schemas and the schema validation applied on read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ITEM_FIELDS = ("name", "item_type", "episodes", "rating", "members")
USER_ITEM_KEY = USER, ITEM = "user_id", "item_id"
OTHER_SIDE = {USER: ITEM, ITEM: USER}

CATALOGUE = _build_schema(
    item_id=LongType(), **dict.fromkeys(ITEM_FIELDS, StringType())
)
RATINGS = _build_schema(
    user_id=LongType(), item_id=LongType(), rating=DoubleType(), ts=IntegerType()
)
ITEM_TAGS = _build_schema(item_id=LongType(), tag=StringType())
GENRES = _build_schema(genre=StringType())
LINES = _build_schema(line_no=LongType(), value=StringType())
USER_VECTORS = _build_schema(user_id=LongType(), features=ArrayType(DoubleType()))
ITEM_VECTORS = _build_schema(item_id=LongType(), features=ArrayType(DoubleType()))

_NUMERIC_WIDENING_ORDER = [
    ByteType(),
    ShortType(),
    IntegerType(),
    LongType(),
    FloatType(),
    DoubleType(),
]


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _can_widen(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return _can_widen(source_type.elementType, target_type.elementType)
    if (
        source_type in _NUMERIC_WIDENING_ORDER
        and target_type in _NUMERIC_WIDENING_ORDER
    ):
        return _NUMERIC_WIDENING_ORDER.index(
            source_type
        ) <= _NUMERIC_WIDENING_ORDER.index(target_type)
    return source_type == target_type


def require_columns(
    df: DataFrame, required_schema: StructType, table_name: str
) -> DataFrame:
    """Validate ``df`` and return it with the required columns cast to their declared types.

    Narrower numeric types are widened and extra columns pass through. Any other mismatch raises a
    single :class:`SchemaError` that lists every offending column.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in required_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column '{field.name}' is missing")
        elif not _can_widen(actual_type, field.dataType):
            errors.append(
                f"column '{field.name}' is {actual_type.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
        elif actual_type != field.dataType:
            casts[field.name] = F.col(field.name).cast(field.dataType)
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
