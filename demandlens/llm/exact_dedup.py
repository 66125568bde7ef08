"""Exact duplicates: group by a 128-bit content hash, then compare bytes.

Texts are grouped by hash *and* by their bytes, so two different texts that share
a hash stay apart.  Each task combines its own copies before the shuffle; a group
that holds a third of all rows moves as one row per task.  No list of members is
ever built: documents find their group by joining on digests alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128 bits of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def duplicate_groups(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest", digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Returns ``id_column``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``,
    one row per input row.  ``keep`` is ``smallest`` or ``largest`` id.  A null text
    equals the empty text.  Rows with equal id and text count separately in
    ``group_size`` and share the value of ``kept``; a null id is kept only where its
    group has no other id.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    groups = (rows.groupBy(digest(F.col("_text")).alias("_hash"), "_text")
              .agg(best("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = rows.select("_id", digest(F.col("_text")).alias("_hash"), F.sha2("_text", 256).alias("text_sha256"))
    return members.join(groups, ["_hash", "text_sha256"]).select(
        F.col("_id").alias(id_column), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
