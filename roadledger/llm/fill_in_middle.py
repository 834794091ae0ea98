"""Rearranging texts so that a model learns to fill in what is missing in their middle.

A text is cut at the ends of two lines into prefix, middle and suffix, and the
middle moves to the end. To find the cuts, every text is divided into blocks of
equal size. Two Fenwick trees over the blocks hold how many lines end and how
many characters begin in each; a descent through the trees gives the block of
any line's end together with the characters before it, and only that block is
then searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, unused

#: Bytes of a block.
BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
NEW_LINE = 10


def fenwick(counts: np.ndarray) -> list[int]:
    """The Fenwick tree of ``counts``: entry i holds the sum of the last ``i & -i`` counts up to the i-th (from 1)."""
    total = np.r_[0, np.cumsum(counts)]
    at = np.arange(len(total))
    return (total - total[at & (at - 1)]).tolist()


class LineEnds:
    """Where the lines of one UTF-8 text end. The last line may lack its line break."""

    def __init__(self, text: bytes | pa.Buffer, block: int = BLOCK):
        self.data, self.block = np.frombuffer(text, np.uint8) if len(text) else np.empty(0, np.uint8), block
        starts = np.arange(0, len(self.data), block)
        breaks, leading = self.data == NEW_LINE, (self.data & 0xC0) != 0x80
        ends, characters = (np.add.reduceat(x, starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64) for x in (breaks, leading))
        self.ends, self.characters = fenwick(ends), fenwick(characters)
        self.n_characters = int(characters.sum())
        self.n_lines = int(ends.sum()) + bool(len(self.data) and self.data[-1] != NEW_LINE)

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters in the first ``lines`` lines."""
        if lines <= 0:
            return 0, 0
        if lines >= self.n_lines:
            return len(self.data), self.n_characters
        at = characters = 0
        step = 1 << (len(self.ends) - 1).bit_length()
        while step:  # to the last block before which fewer than ``lines`` lines end
            if at + step < len(self.ends) and self.ends[at + step] < lines:
                at += step
                lines -= self.ends[at]
                characters += self.characters[at]
            step >>= 1
        inside = self.data[at * self.block : (at + 1) * self.block]
        length = int(np.flatnonzero(inside == NEW_LINE)[lines - 1]) + 1
        return at * self.block + length, characters + int(np.count_nonzero((inside[:length] & 0xC0) != 0x80))


def _rearranged(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Cuts each text after two numbers of lines, drawn from ``first`` and ``second``, unless its form is plain."""
    out = []
    for text, form, a, b in zip(texts, forms.to_pylist(), first.to_pylist(), second.to_pylist(), strict=True):
        data = text.as_buffer() if text.is_valid else b""
        ends = LineEnds(data)
        if form == "plain":
            out.append((ends.n_lines, None, None, bytes(data)))
            continue
        low, high = sorted((a % (ends.n_lines + 1), b % (ends.n_lines + 1)))
        (start, before), (end, until) = ends.after(low), ends.after(high)
        whole = memoryview(data)
        prefix, middle, suffix = whole[:start], whole[start:end], whole[end:]
        parts = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
        joined = b"".join(p.encode() if isinstance(p, str) else p for p in (*parts, MIDDLE, middle))
        out.append((ends.n_lines, before, until - before, joined))
    columns = list(zip(*out, strict=True)) or [(), (), (), ()]
    kinds = {"n_lines": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "arranged": pa.string()}
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def with_middle_last(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with its texts rearranged in ``arranged``, and ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``.

    Of 100 documents about ``rate`` are rearranged, and of 100 of those about
    ``suffix_first`` begin with their suffix (form ``spm``), the others with
    their prefix (``psm``). The draws depend on ``seed`` and ``doc_id`` alone; a
    missing id draws like an empty one. Texts that are empty, missing or hold
    one of the marks stay as they are (``plain``, without character counts); a
    missing text becomes an empty one. Every row stays, repeated ones too. New
    columns that ``docs`` already has get a trailing underscore.
    """
    names = [unused(docs, n) for n in ("n_lines", "form", "prefix_chars", "middle_chars", "arranged")]
    cut = unused(docs, "cut")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(drawn, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (third % 100 >= rate), "plain")
        .when(fourth % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    rearranged = F.arrow_udf(_rearranged, "n_lines long, prefix_chars long, middle_chars long, arranged string")
    out = docs.withColumn(names[1], form).withColumn(cut, rearranged("text", names[1], first, second))
    fields = {n: F.col(cut)[f] for n, f in zip((names[0], *names[2:]), ("n_lines", "prefix_chars", "middle_chars", "arranged"), strict=True)}
    return out.withColumns(fields).drop(cut)


def restored(arranged: Column, form: Column) -> Column:
    """The text that ``with_middle_last`` was given, from its result and form."""
    outer = F.substring_index(arranged, MIDDLE, 1)
    middle = F.substring_index(arranged, MIDDLE, -1)

    def pieces(separator: str) -> tuple[Column, Column]:
        first = F.substring_index(outer, separator, 1)
        return F.substr(first, F.lit(len(PREFIX) + 1)), F.substring_index(outer, separator, -1)

    prefix, suffix = pieces(SUFFIX)
    later_suffix, later_prefix = pieces(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(later_prefix, middle, later_suffix))
        .otherwise(arranged)
    )


def fill_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text rebuilt from it."""
    docs = with_middle_last(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("arranged", 256).alias("output_sha256"),
        F.sha2(restored(F.col("arranged"), F.col("form")), 256).alias("restored_sha256"),
    )
