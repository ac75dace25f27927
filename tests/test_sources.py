import json

import pytest

from tastemill import schemas
from tastemill.schemas import SchemaError, require_columns
from tastemill.sources.delivery import read_lines
from tastemill.sources.documents import read_rating_documents, write_rating_documents
from tastemill.sources.tables import Tables
from tests.compare import assert_rows_equal, with_settings


def test_require_columns_widens_numeric_types_and_keeps_extra_columns(spark):
    narrow_schema = "user_id int, item_id smallint, rating int, ts int, note string"
    df = spark.createDataFrame([(1, 2, 3, 4, "x")], narrow_schema)
    validated_df = require_columns(df, schemas.RATINGS, "ratings")
    assert validated_df.schema[:4] == schemas.RATINGS
    assert_rows_equal(validated_df, [(1, 2, 3.0, 4, "x")])


def test_schema_error_lists_all_invalid_columns(spark):
    invalid_df = spark.createDataFrame([], "user_id string, item_id bigint, ts bigint")
    error_pattern = "ratings: .*'user_id' is string.*'rating' is missing.*'ts'"
    with pytest.raises(SchemaError, match=error_pattern):
        require_columns(invalid_df, schemas.RATINGS, "ratings")


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 1501)]
    (tmp_path / "part-1.csv").write_text("\n".join(lines[:200]))
    (tmp_path / "part-2.csv").write_text("\r\n".join(lines[200:]) + "\r\n")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.files.openCostInBytes": "1",
    }
    with with_settings(spark, small_split_conf):
        assert_rows_equal(
            read_lines(spark, str(tmp_path)), list(enumerate(lines, start=1))
        )


def test_line_numbers_are_stable_when_parallelism_drops_after_read(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 501)]
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    with with_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        # Spark derives the number of input splits from the cluster's current core count.
        with with_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "7"}):
            lines_df = read_lines(spark, str(tmp_path / "lines.csv"))
        assert_rows_equal(lines_df, list(enumerate(lines, start=1)))


def test_empty_file_has_no_lines(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert read_lines(spark, str(tmp_path / "empty.csv")).isEmpty()


def test_missing_genres_table_falls_back_to_defaults(spark, tmp_path):
    assert Tables(spark, str(tmp_path)).genres.distinct().count() == 43


def read_documents(spark, tmp_path, *documents):
    (tmp_path / "documents.json").write_text("\n".join(map(json.dumps, documents)))
    return read_rating_documents(spark, str(tmp_path))


def test_documents_preserve_integer_precision_and_allow_extra_fields(spark, tmp_path):
    complete_document = {
        "uid": 2**62 + 1,
        "mid": 2,
        "score": 8,
        "timestamp": 5,
        "device": "tv",
    }
    ratings_df = read_documents(
        spark, tmp_path, complete_document, {"uid": 1, "mid": 2}
    )
    assert_rows_equal(
        ratings_df, [(2**62 + 1, 2, 8.0, 5, True), (1, 2, None, None, False)]
    )


def test_export_with_only_null_timestamps_round_trips(spark, tmp_path):
    null_ts_df = spark.createDataFrame([(1, 2, 8.0, None)], schemas.RATINGS)
    path = f"{tmp_path}/all"
    write_rating_documents(null_ts_df, path)
    assert_rows_equal(read_rating_documents(spark, path), [(1, 2, 8.0, None, False)])


@pytest.mark.parametrize(
    "document, complaint",
    [
        ({"uid": 1, "score": 8.0, "timestamp": 5}, "'mid' is missing"),
        ({"uid": 1, "mid": 2, "score": "good", "timestamp": 5}, "'score' is string"),
        ({"uid": 1.5, "mid": 2, "score": 8.0, "timestamp": 5}, "'uid' is double"),
    ],
)
def test_invalid_documents_raise_schema_error_naming_column(
    spark, tmp_path, document, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        read_documents(spark, tmp_path, document)
