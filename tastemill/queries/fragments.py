"""DuckDB SQL fragments shared by the reports' reference queries."""

YEARMONTH = "CAST(strftime(epoch_ms(ts::BIGINT * 1000), '%Y%m') AS INTEGER)"


def trim_sql(field: str) -> str:
    """Return SQL that trims leading and trailing characters up to U+0020 from ``field``."""
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer_sql(field: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses ``field`` as an integer, yielding null if it is invalid."""
    is_valid = f"regexp_full_match({field}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({field} AS {sql_type}) END"


def parse_number_sql(field: str) -> str:
    """Return SQL that parses ``field`` as a finite double, yielding null if it is invalid."""
    value = f"TRY_CAST({trim_sql(field)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_valid = (
        f"regexp_full_match({trim_sql(field)}, '{pattern}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_valid} THEN {value} END"


def split_lines_sql(table: str) -> str:
    """Return a subquery that splits each line of ``table`` on commas into the list column ``f``."""
    return f"(SELECT line_no, value, string_split(rtrim(value, ','), ',') AS f FROM {table})"


def tag_rollup_sql(tags_table: str) -> str:
    """Return a subquery that aggregates tags into ``genre`` and ``tags`` per ``item_id``."""
    return f"""(
    SELECT item_id, coalesce(array_to_string(tags, '|'), '') AS genre, tags
    FROM (SELECT item_id, list_sort(list_distinct(list(tag))) AS tags
          FROM {tags_table} GROUP BY item_id))"""


def rank_sql(partition_by: str, order_by: str) -> str:
    """Return a ``row_number()`` window expression aliased as ``rank``."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS rank"


PARSED_ITEMS = f"""(
    SELECT line_no, {parse_integer_sql("f[1]")} AS item_id, {trim_sql("f[2]")} AS name,
           {trim_sql("f[3]")} AS item_type, {trim_sql("f[4]")} AS episodes,
           {trim_sql("f[5]")} AS rating, {trim_sql("f[6]")} AS members
    FROM {split_lines_sql("item_lines")} WHERE len(f) >= 6 AND item_id IS NOT NULL)"""

PARSED_RATINGS = f"""(
    SELECT * FROM (
        SELECT line_no, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[2]")} AS item_id,
               {parse_number_sql("f[3]")} AS rating, {parse_integer_sql("f[4]", "INTEGER")} AS ts
        FROM {split_lines_sql("rating_lines")})
    WHERE COLUMNS(*) IS NOT NULL)"""

PARSED_TAGS = f"""(
    SELECT line_no, {parse_integer_sql("f[1]")} AS item_id, {trim_sql("f[2]")} AS tag
    FROM {split_lines_sql("tag_lines")} WHERE len(f) >= 2 AND item_id IS NOT NULL)"""

ITEM_MEANS = "(SELECT item_id, avg(rating) AS avg FROM ratings GROUP BY item_id)"

ITEM_SCORES = """(
    SELECT item_id, count(*) AS n_scores, avg(rating) AS avg
    FROM ratings WHERE rating <> -1 GROUP BY item_id)"""

SCORED_ITEMS = f"""(
    SELECT item_id, name, item_type, episodes, rating, members,
           coalesce(t.genre, 'null') AS genre, coalesce(avg, 0.0) AS score
    FROM catalogue LEFT JOIN {tag_rollup_sql("item_tags")} t USING (item_id)
    LEFT JOIN {ITEM_MEANS} USING (item_id))"""

GENRE_CHARTS = f"""(
    SELECT g.genre, {rank_sql("g.genre", "score DESC, item_id")}, item_id, score
    FROM genres g JOIN {SCORED_ITEMS} i ON contains(lower(i.genre), lower(g.genre))
    QUALIFY rank <= 10)"""

GENRE_MEMBERS = """(
    SELECT DISTINCT item_id, genre
    FROM item_tags JOIN genres ON contains(lower(tag), lower(genre)))"""

NONZERO_ITEM_VECTORS = (
    "(SELECT * FROM item_vectors WHERE list_dot_product(features, features) > 0)"
)

COSINE_SIMILARITIES = f"""(
    SELECT a.item_id, b.item_id AS other_id, list_cosine_similarity(a.features, b.features) AS score
    FROM {NONZERO_ITEM_VECTORS} a JOIN {NONZERO_ITEM_VECTORS} b ON a.item_id <> b.item_id)"""
