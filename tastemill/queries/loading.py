"""Reports on delivery ingestion and table storage formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import parsing
from tastemill.operators.parsing import (
    ITEM_LINE_FORMAT,
    RATING_LINE_FORMAT,
    TAG_LINE_FORMAT,
)
from tastemill.plans import load, merge
from tastemill.queries import fragments as sql
from tastemill.scratch import new_scratch_path
from tastemill.sources.delivery import Delivery, read_lines
from tastemill.sources.documents import read_rating_documents, write_rating_documents
from tastemill.sources.store import Store
from tastemill.sources.tables import Tables


def parse_items(spark: SparkSession, location: str) -> DataFrame:
    """Parse the valid lines of the item file into typed catalogue rows."""
    return ITEM_LINE_FORMAT.parse(read_lines(spark, Delivery.in_folder(location).items))


PARSE_ITEMS_SQL = f"SELECT * FROM {sql.PARSED_ITEMS}"


def parse_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Parse the valid lines of the rating file into typed rating rows."""
    return RATING_LINE_FORMAT.parse(
        read_lines(spark, Delivery.in_folder(location).ratings)
    )


PARSE_RATINGS_SQL = f"SELECT * FROM {sql.PARSED_RATINGS}"


def parse_tags(spark: SparkSession, location: str) -> DataFrame:
    """Parse the valid lines of the tag file into item-tag pairs."""
    return TAG_LINE_FORMAT.parse(read_lines(spark, Delivery.in_folder(location).tags))


PARSE_TAGS_SQL = f"SELECT * FROM {sql.PARSED_TAGS}"


def rejected_lines(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine malformed lines from all three files and return them with a rejection reason."""
    store = load.run_quarantine(
        spark, Delivery.in_folder(location), new_scratch_path(spark, "store")
    )
    return store.read(load.QUARANTINE)


REJECTED_LINES_SQL = f"""
SELECT * FROM (
    SELECT 'items' AS file, line_no, value,
           CASE WHEN len(f) < 6 THEN 'too_few_fields'
                WHEN {sql.parse_integer_sql("f[1]")} IS NULL THEN 'bad_id' END AS reason
    FROM {sql.split_lines_sql("item_lines")}
    UNION ALL
    SELECT 'ratings', line_no, value,
           CASE WHEN len(f) < 4 THEN 'too_few_fields'
                WHEN {sql.parse_integer_sql("f[1]")} IS NULL OR {sql.parse_integer_sql("f[2]")} IS NULL THEN 'bad_id'
                WHEN {sql.parse_number_sql("f[3]")} IS NULL THEN 'bad_rating'
                WHEN {sql.parse_integer_sql("f[4]", "INTEGER")} IS NULL THEN 'bad_ts' END
    FROM {sql.split_lines_sql("rating_lines")}
    UNION ALL
    SELECT 'tags', line_no, value,
           CASE WHEN len(f) < 2 THEN 'too_few_fields'
                WHEN {sql.parse_integer_sql("f[1]")} IS NULL THEN 'bad_id' END
    FROM {sql.split_lines_sql("tag_lines")})
WHERE reason IS NOT NULL"""


def repair_comma_names(spark: SparkSession, location: str) -> DataFrame:
    """Parse the item lines, repairing names that were split on embedded commas."""
    return parsing.repair_comma_names(
        read_lines(spark, Delivery.in_folder(location).items)
    )


REPAIR_COMMA_NAMES_SQL = f"""
WITH lines AS (
    SELECT *, len(f) > 6 AND regexp_full_match({sql.trim_sql("f[-1]")}, '[0-9]+') AS repaired,
           {sql.trim_sql("array_to_string(f[2:-5], ',')")} AS whole
    FROM {sql.PARSED_ITEMS} JOIN {sql.split_lines_sql("item_lines")} USING (line_no))
SELECT line_no, item_id,
       CASE WHEN NOT repaired THEN name
            WHEN whole LIKE '"%"' THEN replace(whole[2:-2], '""', '"') ELSE whole END AS name,
       if(repaired, {sql.trim_sql("f[-4]")}, item_type) AS item_type,
       if(repaired, {sql.trim_sql("f[-3]")}, episodes) AS episodes,
       if(repaired, {sql.trim_sql("f[-2]")}, rating) AS rating,
       if(repaired, {sql.trim_sql("f[-1]")}, members) AS members, repaired
FROM lines"""


def search_index_rebuild(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the search index from the delivery and read it back, one document per item."""
    delivery = Delivery.in_folder(location)
    store = load.run_search_rebuild(
        spark, delivery.items, delivery.tags, new_scratch_path(spark, "store")
    )
    return store.read(load.SEARCH_INDEX)


SEARCH_INDEX_REBUILD_SQL = f"""
SELECT item_id, name, item_type, episodes, rating, members, genre
FROM {sql.PARSED_ITEMS} LEFT JOIN {sql.tag_rollup_sql(sql.PARSED_TAGS)} USING (item_id)
QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)"""


def rating_lookup_tables(spark: SparkSession, location: str) -> DataFrame:
    """Write rating lookup tables keyed by user and by item, then summarise each table per id."""
    store = Store(spark, new_scratch_path(spark, "store"))
    ratings = Tables(spark, location).ratings
    store.commit(load.rating_lookup_tables(ratings, ratings.count()))

    def read_lookup(table: str, entity: str) -> DataFrame:
        keys = F.lit(entity).alias("lookup"), F.col(f"{entity}_id").alias("id")
        return store.read(table).select(*keys, "rating", "ts")

    lookups = read_lookup(load.RATINGS, "user").union(
        read_lookup(load.RATINGS_BY_ITEM, "item")
    )
    return lookups.groupBy("lookup", "id").agg(
        F.count("*").alias("n_rows"),
        F.sum("rating").alias("rating_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


RATING_LOOKUP_TABLES_SQL = """
SELECT lookup, id, count(*) AS n_rows, sum(rating) AS rating_sum,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT 'user' AS lookup, user_id AS id, rating, ts FROM ratings
      UNION ALL SELECT 'item', item_id, rating, ts FROM ratings)
GROUP BY lookup, id"""


def rating_documents_read(spark: SparkSession, location: str) -> DataFrame:
    """Export the ratings as JSON documents and read them back with the declared schema."""
    collection_path = new_scratch_path(spark, "documents")
    write_rating_documents(Tables(spark, location).ratings, collection_path)
    return read_rating_documents(spark, collection_path)


RATING_DOCUMENTS_READ_SQL = """
SELECT user_id, item_id, rating, ts, rating IS NOT NULL AND ts IS NOT NULL AS complete
FROM ratings"""


def catalogue_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the new item file into the catalogue and return each item with its merge action."""
    store = Store(spark, new_scratch_path(spark, "store"))
    merge.seed_catalogue(store, Tables(spark, location).catalogue)
    return merge.merge_items(
        store, read_lines(spark, Delivery.in_folder(location).items)
    )


CATALOGUE_UPSERT_SQL = f"""
WITH stored AS (
    SELECT DISTINCT ON (item_id) item_id, [name, item_type, episodes, rating, members] AS old
    FROM catalogue ORDER BY item_id, name, item_type, episodes, rating, members),
incoming AS (
    SELECT item_id, arg_max([name, item_type, episodes, rating, members], line_no) AS new
    FROM {sql.PARSED_ITEMS} GROUP BY item_id)
SELECT item_id, f[1] AS name, f[2] AS item_type, f[3] AS episodes, f[4] AS rating, f[5] AS members,
       CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
            WHEN old IS NOT DISTINCT FROM new THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT *, coalesce(new, old) AS f FROM stored FULL JOIN incoming USING (item_id))"""


def ratings_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the new rating file and return the latest rating for each user-item pair."""
    store = Store(spark, new_scratch_path(spark, "store"))
    merge.seed_current_ratings(store, Tables(spark, location).ratings)
    return merge.merge_ratings(
        store, read_lines(spark, Delivery.in_folder(location).ratings)
    )


RATINGS_UPSERT_SQL = f"""
SELECT DISTINCT ON (user_id, item_id) user_id, item_id, rating, ts, source
FROM (SELECT *, 'stored' AS source FROM ratings
      UNION ALL BY NAME SELECT *, 'delivery' AS source FROM {sql.PARSED_RATINGS})
ORDER BY user_id, item_id, ts DESC NULLS LAST, line_no DESC NULLS LAST, rating DESC NULLS LAST"""
