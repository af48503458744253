"""Line deduplication that sorts line hashes and produces bitmaps, using only built-in functions.

Texts are split on line feeds; a null or empty text is one empty line. A line's deduplication key is
the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key meets the minimum length
are kept only in the smallest `doc_id` containing that key, which retains all its occurrences.

The text itself is never sorted. The sort key is the 128-bit hash, then the document, then the
position. The range boundaries include all three, so a hot key is spread over many tasks.

Rows with the same id and text count as one document. Documents that share an id are not
deduplicated against each other, and null ids sort last.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import WHITESPACE, distinct_documents, id_order
from orderlake.llm.ranges import repartition_by_range_id, with_range_id
from orderlake.sources.scratch import materialize

MIN_KEY_LENGTH = 10


def build_keep_bitmaps(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return `doc_key`, `doc_id`, `n_lines`, `n_dropped` and the `keep` bitmap for each document.

    Bit `i % 64` of word `i // 64` is set if line `i` is kept. All-ones words are run-length encoded:
    each entry of `keep` holds the run length (`full_words`) and the `bits` of the word after the
    run. Lines beyond the last entry are kept, so a document with no dropped lines has no entries.
    """
    key = _line_key(F.col("line"))
    hash_parts = F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias(
        "low"
    )
    lines = materialize(
        distinct_documents(docs)
        .select(
            "doc_key",
            "doc_id",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("key", key)
        .withColumn(
            "hash", F.when(F.length("key") >= min_key_length, F.struct(*hash_parts))
        )
        .drop("line", "key")
    )
    bitmap_words = (
        _find_duplicate_lines(lines.filter("hash IS NOT NULL"))
        .groupBy("doc_key", F.shiftright("position", 6).alias("index"))
        .agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "bits"))).alias("words"),
            F.sum(64 - F.bit_count("bits")).alias("n_dropped"),
        )
    )

    def encode_entry(word: Column, entry_index: Column) -> Column:
        prev_word_index = F.coalesce(
            F.get("words", entry_index - 1)["index"], F.lit(-1)
        )
        run_length = word["index"] - prev_word_index - 1
        return F.struct(run_length.alias("full_words"), word["bits"].alias("bits"))

    line_counts = lines.groupBy("doc_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_lines")
    )
    return line_counts.join(bitmap_words, "doc_key", "left").select(
        "doc_key",
        "doc_id",
        "n_lines",
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.coalesce(F.transform("words", encode_entry), F.array()).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add `text`, the kept lines joined by line feeds, to the output of `build_keep_bitmaps(docs)`."""

    def decode_entry(entry: Column) -> Column:
        ones = F.array_repeat(F.lit(-1).cast("long"), entry["full_words"])
        return F.array_append(ones, entry["bits"])

    def filter_lines(bitmap_words: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            word = F.coalesce(F.get(bitmap_words, F.shiftright(position, 6)), F.lit(-1))
            return F.getbit(word, position % 64) == 1

        return F.array_join(F.filter(F.split("text", "\n"), should_keep), "\n")

    # Pass the bitmap as a lambda argument so it is decoded once per document, not once per line.
    text = F.transform(
        F.array(F.flatten(F.transform("keep", decode_entry))), filter_lines
    )[0]
    texts = distinct_documents(docs).select("doc_key", "text")
    return bitmaps.join(texts, "doc_key").withColumn("text", text)


def _line_key(line: Column) -> Column:
    stripped = F.btrim(line, F.lit(WHITESPACE))
    # `lower` is many times faster than `translate` and is equivalent for ASCII text.
    return F.when(F.octet_length(line) == F.length(line), F.lower(stripped)).otherwise(
        F.translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash first occurs in another document."""
    lines = lines.select("hash", id_order().alias("holder"), "position", "doc_key")
    with_ranges = with_range_id(lines, "hash", "holder", "doc_key", "position")
    with_ranges = with_ranges.select("hash.*", "*").drop("hash")
    # Only boundary hashes can span ranges, so this has at most one row per range.
    boundaries = (
        with_ranges.filter("on_edge")
        .groupBy("high", "low")
        .agg(F.min("holder").alias("earliest"))
    )
    window = (
        Window.partitionBy("high", "low", "range")
        .orderBy("holder", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_by_range_id(with_ranges.drop("on_edge"))
        .withColumn("first_in_range", F.first("holder").over(window))
        .join(F.broadcast(boundaries), ["high", "low"], "left")
        .filter("holder != coalesce(earliest, first_in_range)")
    )
