"""Read and write the numbered lines of a delivery: an item file, a rating file and a tag file."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill import schemas
from tastemill.scratch import materialise

_MAX_BROADCAST_BYTES = 256 << 20
_BYTE_ORDER_MARK = "\ufeff"
_FILE_POSITION_EXPR = """struct(
    _metadata.file_path AS file,
    _metadata.file_block_start AS split,
    monotonically_increasing_id() AS row_id)"""


def _is_parquet_path(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def _read_parquet_lines(spark: SparkSession, path: str) -> DataFrame:
    return schemas.require_columns(
        spark.read.parquet(str(path)), schemas.LINES, str(path)
    )


def _assign_line_numbers(materialised_df: DataFrame) -> DataFrame:
    """Replace the file position struct in ``line_no`` with a 1-based line number.

    Row ids are consecutive within a split, so each split only needs an offset based on the number
    of preceding lines. Only one summary row per split is collected to the driver.
    """
    positions_df = materialised_df.selectExpr("line_no.*", "* EXCEPT (line_no)")
    splits = (
        positions_df.groupBy("file", "split")
        .agg(F.max("row_id").alias("last_row_id"), F.count("*").alias("n_lines"))
        .toArrow()
        .sort_by([("file", "ascending"), ("split", "ascending")])
    )
    offsets = pc.subtract(pc.cumulative_sum(splits["n_lines"]), splits["last_row_id"])
    offsets_table = pa.table(
        {"file": splits["file"], "split": splits["split"], "shift": offsets}
    )
    offsets_df = materialised_df.sparkSession.createDataFrame(offsets_table)
    if offsets_table.nbytes <= _MAX_BROADCAST_BYTES:
        offsets_df = F.broadcast(offsets_df)
    joined_df = positions_df.join(offsets_df, ["file", "split"], "left")
    return joined_df.withColumn("line_no", F.expr("row_id + shift")).select(
        *materialised_df.columns
    )


def materialise_lines(
    spark: SparkSession, path: str, add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Scan the lines once, apply ``add_columns`` and materialise the result.

    ``add_columns`` must preserve every row and leave ``line_no`` unchanged. Text lines are numbered
    only after materialisation: split boundaries depend on the available executors, so a second
    scan might not produce the same splits as the first.
    """
    if _is_parquet_path(path):
        return materialise(add_columns(_read_parquet_lines(spark, path)))
    lines_df = spark.read.text(str(path)).selectExpr(
        f"{_FILE_POSITION_EXPR} AS line_no", "value"
    )
    return _assign_line_numbers(materialise(add_columns(lines_df)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or ``.parquet`` table as ``line_no`` (higher is later) and ``value``.

    A folder of text files is treated as a single file, concatenated in file name order.
    """
    if _is_parquet_path(path):
        return _read_parquet_lines(spark, path)
    return materialise_lines(spark, path, lambda df: df)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write numbered lines, such as corrected quarantine records, to a new folder of text files.

    Readers strip a byte-order mark (BOM) at the start of a file. If a file's first line begins
    with a BOM, a second one is prepended so that the original survives a round trip.
    """
    sorted_df = lines_df.repartitionByRange("line_no").sortWithinPartitions("line_no")
    row_index_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS place"
    needs_extra_bom = (F.col("place") == 0) & F.col("value").startswith(
        _BYTE_ORDER_MARK
    )
    escaped_value = F.concat_ws("", F.when(needs_extra_bom, _BYTE_ORDER_MARK), "value")
    sorted_df.selectExpr("value", row_index_expr).select(escaped_value).write.text(path)


@dataclass(frozen=True)
class Delivery:
    """Paths to the three input files: comma-separated text or Parquet tables of numbered lines."""

    items: str
    ratings: str
    tags: str

    @classmethod
    def in_folder(cls, folder: str) -> "Delivery":
        """Create a delivery from a folder's ``item_lines``, ``rating_lines`` and ``tag_lines``."""
        return cls(
            *(f"{folder}/{kind}_lines.parquet" for kind in ("item", "rating", "tag"))
        )
