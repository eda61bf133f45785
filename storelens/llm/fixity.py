"""Merkle audit of web-archive replicas.

Records are hashed; the hashes of the records in each range of offsets make the range's
hash, ranges make their file's, files their shelf's, and shelves the archive's. Two replicas
with equal roots are equal, and the audit ends there. Otherwise only shelves, files and ranges
whose hashes differ are opened. Inside them records are matched by their content and then by
their id, as a record that is lost or added moves all later ones of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import materialize

FILE_RECORDS = 2_000
RANGE_BYTES = 1 << 20
SHELVES = 1024
DAMAGE = "file bigint, record_id string, offset bigint, length bigint, damage string"


def laid_out(records: DataFrame, *order: str) -> DataFrame:
    """``records`` (``file``, ``record``, ...) with their ``offset`` when each file holds its records
    end to end in ``order``."""
    line = Window.partitionBy("file").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(line), F.lit(0)))


def archive_records(pages: DataFrame) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as response records of archive files.

    Returns ``file``, ``page_id``, ``record`` (its text) and ``offset`` (of the record in its file).
    Null fields are written empty. Files hold about ``FILE_RECORDS`` records each.
    """
    files = max(1, -(-pages.count() // FILE_RECORDS))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), text("page_id"),
        F.lit(">\r\nWARC-Target-URI: "), text("url"), F.lit("\r\nContent-Length: "),
        F.octet_length(text("html")).cast("string"), F.lit("\r\n\r\n"), text("html"), F.lit("\r\n\r\n"))
    placed = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("file"), "page_id", record.alias("record"))
    return laid_out(placed, "page_id", "record")


def _level(nodes: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Hash the hashes of each group, in order. Groups are bounded by the tree's layout."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct(order, "hash"))), lambda x: F.concat_ws(":", x[order], x["hash"]))
    return materialize(nodes.groupBy(*keys).agg(F.sha2(F.array_join(ordered, "|"), 256).alias("hash")), "merkle")


def merkle_levels(records: DataFrame) -> dict[str, DataFrame]:
    """The tree of ``records`` (``file``, ``offset``, ``record``): one stored frame per level, without texts."""
    leaves = materialize(records.select(
        F.pmod(F.xxhash64("file"), F.lit(SHELVES)).alias("shelf"), "file", F.floor(F.col("offset") / RANGE_BYTES).alias("range"),
        "offset", F.octet_length("record").cast("bigint").alias("length"), F.sha2(F.col("record").cast("binary"), 256).alias("hash"),
        F.regexp_extract(F.substring("record", 1, 1000), "WARC-Record-ID: *<([^>]*)>", 1).alias("record_id")), "merkle")
    levels = {"records": leaves, "ranges": _level(leaves, ["shelf", "file", "range"], "offset")}
    levels["files"] = _level(levels["ranges"], ["shelf", "file"], "range")
    levels["shelves"] = _level(levels["files"], ["shelf"], "file")
    return levels


def root_hash(levels: dict[str, DataFrame]) -> str:
    """The hash over all shelves, of which there are at most ``SHELVES``."""
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("shelf", "hash"))), lambda x: F.concat_ws(":", x["shelf"], x["hash"])), "|")
    return levels["shelves"].agg(F.sha2(joined, 256)).first()[0]


def _apart(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of the nodes that differ or that only one side has."""
    other = b.select(*keys, F.col("hash").alias("other"))
    return a.join(other, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other"))).select(*keys)


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original``, one row each.

    (``file``, ``record_id``, ``offset``, ``length``, ``damage``): damage is changed, missing or added, and
    offset and length are those in the original (an added record: in the replica). Equal replicas give
    no rows. A record that only moved within its file is sound. Records that repeat are matched one to
    one; a changed record is one whose id, or lack of one, the file still has with other content."""
    left, right = merkle_levels(original), merkle_levels(replica)
    if root_hash(left) == root_hash(right):
        return original.sparkSession.createDataFrame([], DAMAGE)
    opened = _apart(left["shelves"], right["shelves"], ["shelf"])
    for level, keys in (("files", ["shelf", "file"]), ("ranges", ["shelf", "file", "range"])):
        above = keys[:-1]
        opened = _apart(left[level].join(opened, above, "left_semi"), right[level].join(opened, above, "left_semi"), keys)
    opened = materialize(opened, "merkle")

    def numbered(rows: DataFrame, by: str) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("file", by).orderBy("offset")))

    a, b = (numbered(side["records"].join(opened, ["shelf", "file", "range"], "left_semi"), "hash") for side in (left, right))
    same = ["file", "hash", "copy"]
    lost, new = (numbered(x.join(y.select(*same), same, "left_anti"), "record_id") for x, y in ((a, b), (b, a)))
    new = new.select("file", "record_id", "copy", F.col("offset").alias("new_offset"), F.col("length").alias("new_length"))
    damage = F.when(F.col("new_offset").isNull(), "missing").when(F.col("offset").isNull(), "added").otherwise("changed")
    return lost.join(new, ["file", "record_id", "copy"], "full").select(
        F.col("file").cast("bigint").alias("file"), "record_id", F.coalesce("offset", "new_offset").alias("offset"),
        F.coalesce("length", "new_length").alias("length"), damage.alias("damage"))
