"""Read input tables and validate their schemas."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill import schemas
from tastemill.session import map_concurrently
from tastemill.sources.store import TableNotFoundError, Store

# Genres to build charts for when no `genres` table is provided. "Spacel" is intentional: it
# matches the spelling in existing charts.
DEFAULT_GENRES = [
    "Action",
    "Adventure",
    "Cars",
    "Comedy",
    "Dementia",
    "Demons",
    "Drama",
    "Ecchi",
    "Fantasy",
    "Game",
    "Harem",
    "Hentai",
    "Historical",
    "Horror",
    "Josei",
    "Kids",
    "Magic",
    "Martial Arts",
    "Mecha",
    "Military",
    "Music",
    "Mystery",
    "Parody",
    "Police",
    "Psychological",
    "Romance",
    "Samurai",
    "School",
    "Sci-Fi",
    "Seinen",
    "Shoujo",
    "Shoujo Ai",
    "Shounen",
    "Shounen Ai",
    "Slice of Life",
    "Spacel",
    "Sports",
    "Super Power",
    "Supernatural",
    "Thriller",
    "Vampire",
    "Yaoi",
    "Yuri",
]


class Tables:
    """Input tables at one location. Published tables take precedence over ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._store = Store(spark, location)

    def opened(self, *names: str) -> "Tables":
        """Open the named tables concurrently, as each needs a file listing and a small job."""
        map_concurrently(self.spark, lambda name: getattr(self, name), names)
        return self

    def has(self, name: str) -> bool:
        """Return whether the table exists at this location."""
        return name in self._store.tables() or self._store.root.has(f"{name}.parquet")

    def read(self, name: str, required: StructType) -> DataFrame:
        """Read a table and validate that it has the required columns."""
        if name in self._store.tables():
            df = self._store.read(name)
        elif self._store.root.has(f"{name}.parquet"):
            df = self.spark.read.parquet(self._store.root.path_of(f"{name}.parquet"))
        else:
            raise TableNotFoundError(self._store.root.path, name)
        return schemas.require_columns(df, required, name)

    @cached_property
    def ratings(self) -> DataFrame:
        """One row per rating event."""
        return self.read("ratings", schemas.RATINGS)

    @cached_property
    def catalogue(self) -> DataFrame:
        """One row per catalogue entry; item ids may be duplicated."""
        return self.read("catalogue", schemas.CATALOGUE)

    @cached_property
    def item_tags(self) -> DataFrame:
        """One row per tag assigned to an item."""
        return self.read("item_tags", schemas.ITEM_TAGS)

    @cached_property
    def genres(self) -> DataFrame:
        """Genres to build charts for: the ``genres`` table, falling back to the default list."""
        if self.has("genres"):
            return self.read("genres", schemas.GENRES)
        return self.spark.createDataFrame(pa.table({"genre": DEFAULT_GENRES}))

    @cached_property
    def user_vectors(self) -> DataFrame:
        """One latent factor vector per user."""
        return self.read("user_vectors", schemas.USER_VECTORS)

    @cached_property
    def item_vectors(self) -> DataFrame:
        """One latent factor vector per item."""
        return self.read("item_vectors", schemas.ITEM_VECTORS)
