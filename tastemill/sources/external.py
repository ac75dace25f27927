"""Serving stores for results: a MongoDB database, an Elasticsearch index, or plain files.

The MongoDB and Elasticsearch connectors aren't bundled; add them with ``spark-submit --packages``.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.schemas import require_columns
from tastemill.sources.store import Replace, Store


@dataclass(frozen=True)
class DocumentFolder:
    """A file-based store with one subfolder per collection; ``options`` apply to every write."""

    location: str
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, collections: Mapping[str, DataFrame]) -> None:
        """Overwrite the given collections in a single commit, leaving the others unchanged."""
        spark = next(iter(collections.values())).sparkSession
        changes = {
            name: Replace(df, format=self.format, options=self.options)
            for name, df in collections.items()
        }
        Store(spark, self.location).commit(changes)


@dataclass(frozen=True)
class DocumentDatabase:
    """A database in a document store; ``options`` are passed to the connector on every call."""

    uri: str
    database: str
    connector: str = "mongodb"
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, collection: str) -> dict[str, str]:
        target_options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
        }
        return {**self.options, **target_options}

    def read(
        self, spark: SparkSession, collection: str, required: StructType
    ) -> DataFrame:
        """Read a collection and validate that it has the required columns."""
        df = spark.read.load(format=self.connector, **self._options(collection))
        return require_columns(df, required, collection)

    def replace(self, collections: Mapping[str, DataFrame]) -> None:
        """Overwrite each named collection with its DataFrame. Executors write in parallel."""
        for name, df in collections.items():
            df.write.save(
                format=self.connector, mode="overwrite", **self._options(name)
            )

    def create_indexes(self, indexes: Iterable[tuple[str, str]]) -> None:
        """Create an ascending index for each (collection, column) pair. Requires ``pymongo``."""
        try:
            from pymongo import MongoClient
        except ImportError as exc:
            raise RuntimeError("creating indexes needs the 'mongodb' extra") from exc
        with MongoClient(self.uri) as client:
            for collection, column in indexes:
                client[self.database][collection].create_index(column)


@dataclass(frozen=True)
class SearchIndex:
    """An index in a search cluster; ``nodes`` is a comma-separated list of ``host:port``."""

    nodes: str
    index: str
    connector: str = "es"
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, df: DataFrame, key: str) -> None:
        """Overwrite the index. Using ``key`` as the document id makes task retries idempotent."""
        target_options = {
            "es.nodes": self.nodes,
            "es.resource": self.index,
            "es.mapping.id": key,
        }
        df.write.save(
            format=self.connector,
            mode="overwrite",
            **{**self.options, **target_options}
        )
