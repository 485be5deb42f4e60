"""Removal of boilerplate lines by how many of a site's pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import materialise, read_table

#: Site-wide lines can stand on a twelfth of a host's pages only, as not every page of a site has the same
#: frame; a common sentence reaches a twentieth.
RATIO = 0.07


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host: str, ratio: float, min_pages: int) -> DataFrame:
    """One row per host that has boilerplate: `_host`, and `_drop` with the hashes of those lines.

    A host has at most (lines per page) / ratio such lines, however many pages it has. Pages that share
    a line and also the smallest hash among their other lines count once for it: they are near copies
    of a page, whose lines are its content.
    """
    known = pages.where(F.col(host).isNotNull()).select(F.col(host).alias("_host"), F.col("text").alias("_text"))
    totals = known.groupBy("_host").agg(F.count("*").alias("_pages"))
    filled = F.filter(F.split("_text", "\n"), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(filled, line_hash))  # a page counts once for each line
    least = F.slice(F.array_sort("_lines"), 1, 2)
    lines = known.select("_host", hashes.alias("_lines")).select("_host", least.alias("_least"), F.explode("_lines").alias("_line"))
    other = F.when(F.get("_least", F.lit(0)) == F.col("_line"), F.get("_least", F.lit(1))).otherwise(F.get("_least", F.lit(0)))
    counts = lines.select("_host", "_line", other.alias("_other")).distinct().groupBy("_host", "_line").agg(F.count("*").alias("_n"))
    frequent = counts.where(F.col("_n") >= min_pages).join(totals, "_host").where(F.col("_n") > ratio * F.col("_pages"))
    return frequent.groupBy("_host").agg(F.collect_set("_line").alias("_drop"))


def drop_boilerplate(pages: DataFrame, host: str = "source", ratio: float = RATIO, min_pages: int = 3) -> DataFrame:
    """Drop the lines that more than `ratio` of their host's pages hold, and at least `min_pages` of them,
    so that a few pages of a small host may share a line.

    Lines are compared without spaces around them; blank lines stay. The result has the columns of
    `pages` with the new text, and lines_dropped. A page whose every line is boilerplate keeps its
    text: it is a copy of a page, which is for document deduplication to judge, and not a frame
    around content. Pages without a host or text stay as they are. Repeated rows count as pages.
    """
    found = materialise(boilerplate_lines(pages, host, ratio, min_pages), "boilerplate-lines")
    rows = pages.join(found, F.col(host) == F.col("_host"), "left")

    def stays(line: Column) -> Column:
        return (F.trim(line) == "") | ~F.array_contains("_drop", line_hash(line))

    lines = F.split("text", "\n")
    kept = F.when(F.col("_drop").isNotNull() & F.col("text").isNotNull(), F.filter(lines, stays))
    rows = rows.withColumn("_kept", kept)
    new = F.array_join("_kept", "\n")
    changed = F.col("_kept").isNotNull() & (F.trim(F.translate(new, "\n", "")) != "")
    dropped = F.when(changed, F.size(lines) - F.size("_kept")).otherwise(0)
    rows = rows.withColumn("lines_dropped", dropped).withColumn("text", F.when(F.col("lines_dropped") > 0, new).otherwise(F.col("text")))
    return rows.select(*(c for c in pages.columns if c != "lines_dropped"), "lines_dropped")


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))
