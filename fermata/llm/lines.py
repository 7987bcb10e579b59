"""Line de-duplication by overlapping windows of consecutive lines, in built-in column functions only.

Every run of three non-blank lines in a document is a window, and so is every run of one or two that
holds more than 50 words. A window that stands anywhere else before (in a document with a smaller id,
or earlier in the same one) marks its lines; marked lines of overlapping windows merge, and go. Other
single repeated lines stay, as headings and short answers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.storage import stored

BLANKS = " \t\r\v\f"  # around a line they don't count, so copies with other line ends are copies


def _windows(width: int, most_words: int) -> tuple[Column, Column]:
    """Array of (start, end, h, g): line numbers and two hashes of each window of trimmed lines; and its column ``full``."""

    def line_of(line: Column, at: Column) -> Column:
        return F.struct(at.alias("at"), F.trim(line, F.lit(BLANKS)).alias("line"), F.regexp_count(line, F.lit(r"\S+")).alias("words"))

    full = F.filter(F.transform("lines", line_of), lambda x: x["line"] != "")

    def windows(size: int) -> Column:
        def own(i: Column) -> list[Column]:
            return [F.get("full", i + k) for k in range(size)]

        def window(i: Column) -> Column:
            text = [x["line"] for x in own(i)]
            return F.struct(own(i)[0]["at"].alias("start"), own(i)[-1]["at"].alias("end"),
                            F.xxhash64(*text).alias("h"), F.hash(*text).alias("g"))

        starts = F.when(F.size("full") >= size, F.sequence(F.lit(0), F.size("full") - size)).otherwise(F.array().cast("array<int>"))
        if size < width:
            starts = F.filter(starts, lambda i: sum((x["words"] for x in own(i)), F.lit(0)) > most_words)
        return F.transform(starts, window)

    return F.inline(F.concat(*[windows(size) for size in range(1, width + 1)])), full


def repeated_lines(docs: DataFrame, width: int = 3, most_words: int = 50) -> DataFrame:
    """(doc_id, covered): the numbers of the lines, from 0, that later copies of windows cover.

    Runs of fewer than ``width`` lines are windows if they hold more than ``most_words`` words.
    """
    windows, full = _windows(width, most_words)
    lines = docs.select("doc_id", F.split("text", "\n").alias("lines")).withColumn("full", full)
    windows = stored(lines.select("doc_id", windows), "windows")
    place = F.struct("doc_id", "start")
    first = windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = windows.join(first, ["h", "g"]).filter(place != F.col("first"))
    return later.groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "end")))).alias("covered"))


def without_repeated_lines(docs: DataFrame, width: int = 3, most_words: int = 50) -> DataFrame:
    """``docs`` with later copies of line windows taken out of ``text``, and the count ``n_removed_lines``.

    Columns other than doc_id and text pass through, but for one named ``n_removed_lines``. A null text stays null; texts with fewer than
    ``width`` non-blank lines and at most ``most_words`` words stay as they are; a text of which every
    line goes becomes empty. Rows that repeat a doc_id count as one document and are cut alike; rows
    without a doc_id stay whole.
    """
    found = repeated_lines(docs.select("doc_id", "text").filter("doc_id is not null"), width, most_words)
    covered, lines = F.col("found.covered"), F.split("docs.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    text = F.array_join(F.transform(F.array_sort(kept), lambda i: F.get(lines, i)), "\n")
    text = F.when(covered.isNull(), F.col("docs.text")).otherwise(text).alias("text")
    columns = [text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns if c != "n_removed_lines"]
    return docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id") == F.col("found.doc_id"), "left").select(
        *columns, F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_removed_lines"))


def without_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages: doc_id, text, n_removed_lines."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
