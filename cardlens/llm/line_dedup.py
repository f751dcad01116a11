"""Remove passages of three or more lines that occurred before, in any document.

Single lines repeat for good reasons (headings, signatures).  Three lines in a
row that repeat are boilerplate or copied text.  Every window of three
consecutive lines is hashed, the first place of each repeated window is looked
up, and all later places are taken out, merged where they overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.batches import documents
from cardlens.operators.materialize import materialize

WINDOW_LINES = 3
NEWLINE = "\n"


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window of three lines: two hashes, the document, and the first and last line number.

    Blank lines neither start nor fill a window, but lie within it.  Blanks at
    the ends of a line don't count.
    """
    lines = F.transform(
        F.split("text", NEWLINE), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))
    )
    filled = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", text_key().alias("text_key"), F.filter(lines, lambda x: x["line"] != "").alias("filled")
    )
    last = F.size("filled") - WINDOW_LINES + 1
    neighbours = F.arrays_zip(
        *[F.slice("filled", k + 1, F.greatest(last, F.lit(0))).alias(f"l{k}") for k in range(WINDOW_LINES)]
    )
    window = F.explode(neighbours).alias("w")
    texts = [F.col(f"w.l{k}.line") for k in range(WINDOW_LINES)]
    return filled.select("doc_id", "text_key", window).select(
        F.xxhash64(*texts).alias("hash_a"),
        F.xxhash64(*reversed(texts), F.lit(1)).alias("hash_b"),
        "doc_id",
        "text_key",
        F.col("w.l0.at").alias("first_line"),
        F.col(f"w.l{WINDOW_LINES - 1}.at").alias("last_line"),
    )


def text_key() -> Column:
    """Tells rows apart that share a document id but not the text."""
    return F.xxhash64("text")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document the numbers of the lines that windows with an earlier place cover (``covered``)."""
    windows = line_windows(docs)
    place = F.struct("doc_id", "text_key", "first_line")
    # Written out, so that the join below can split the rows of a very frequent window.
    repeated = materialize(
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min(place).alias("first_place"), F.max(place).alias("last_place"))
        .where(F.col("first_place") != F.col("last_place"))
        .drop("last_place")
    )
    covered = F.array_distinct(
        F.flatten(F.transform(F.collect_set(F.struct("first_line", "last_line")), lambda r: F.sequence(r["first_line"], r["last_line"])))
    )
    return (
        windows.join(repeated, ["hash_a", "hash_b"])
        .where(place != F.col("first_place"))
        .groupBy("doc_id", "text_key")
        .agg(covered.alias("covered"))
    )


def lines_left(text: str, covered: str) -> Column:
    """The lines of a text whose numbers aren't among the covered ones, in time linear in both."""
    lines = F.split(text, NEWLINE)
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(covered))
    # Inside a function of an array, so that the text is split once and not per line.
    both = F.array(F.struct(lines.alias("lines"), numbers.alias("numbers")))
    return F.transform(both, lambda x: F.transform(x["numbers"], lambda i: F.get(x["lines"], i)))[0]


def shortened(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), its ``new_text``, ``n_lines`` and ``n_removed``."""
    found = repeated_lines(docs.select("doc_id", "text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", text_key().alias("text_key"))
    return rows.join(found, ["doc_id", "text_key"], "left").select(
        "row",
        F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(lines_left("text", "covered"), NEWLINE)).alias("new_text"),
        F.coalesce(F.array_size(F.split("text", NEWLINE)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("covered"), F.lit(0)).cast("long").alias("n_removed"),
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without the repeated passages, ``n_lines`` before and ``n_removed`` (long).

    The first place is the one with the smallest document id, then line number.
    Texts of fewer than three filled lines stay as they are.  Null texts stay
    null and have no lines.  Rows with equal id and text count as one document
    and are treated alike; rows without an id are neither compared nor changed.
    """
    return shortened(docs).select("row.doc_id", F.col("new_text").alias("text"), "n_lines", "n_removed")


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns and shortened texts, without the rows of which nothing filled is left."""
    left = shortened(docs).where((F.col("n_removed") == 0) | (F.trim(F.translate("new_text", NEWLINE, " ")) != ""))
    return left.select(*[F.col("new_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or line already has."""
    return remove_repeated_lines(documents(spark, tables_dir))
