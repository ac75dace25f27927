"""Read and write ratings as a collection of JSON documents with short field names."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tastemill import schemas
from tastemill.sources.files import Folder

# Maps each ratings column to its document field name.
DOCUMENT_FIELDS = {
    "user_id": "uid",
    "item_id": "mid",
    "rating": "score",
    "ts": "timestamp",
}

_DOCUMENT_SCHEMA = StructType(
    [StructField(DOCUMENT_FIELDS[f.name], f.dataType) for f in schemas.RATINGS]
)

# JSON integers are inferred as longs; 32-bit overflow is only detected when a value is read.
_INFERRED_JSON_SCHEMA = StructType(
    [
        StructField(f.name, LongType()) if f.dataType == IntegerType() else f
        for f in _DOCUMENT_SCHEMA
    ]
)

_SCHEMA_FILE = "_schema.json"


def write_rating_documents(ratings_df: DataFrame, path: str) -> None:
    """Write one document per rating to a new folder, omitting null fields.

    The schema is saved alongside the documents because an all-null field can't be inferred.
    """
    documents_df = ratings_df.select(*DOCUMENT_FIELDS).withColumnsRenamed(
        DOCUMENT_FIELDS
    )
    documents_df.write.json(path, ignoreNullFields=True)
    Folder(ratings_df.sparkSession, path).create_text(
        _SCHEMA_FILE, documents_df.schema.json()
    )


def _read_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection with its saved schema, or infer one from all documents if there is none."""
    folder, schema = Folder(spark, path), None
    if folder.has(_SCHEMA_FILE):
        schema = StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_rating_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents into the standard rating columns; ``complete`` flags rows without nulls.

    Raises :class:`~tastemill.schemas.SchemaError` if a required field is missing from the
    collection or has an incompatible type. Extra fields are ignored.
    """
    raw_df = _read_collection(spark, path)
    if raw_df.columns or not raw_df.isEmpty():
        schemas.require_columns(raw_df, _INFERRED_JSON_SCHEMA, path)
    documents_df = spark.read.json(path, schema=_DOCUMENT_SCHEMA, mode="FAILFAST")
    is_complete = F.lit(True)
    for column in DOCUMENT_FIELDS:
        is_complete &= F.col(column).isNotNull()
    return documents_df.toDF(*DOCUMENT_FIELDS).withColumn("complete", is_complete)
