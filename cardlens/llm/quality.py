"""Quality rules: word and line counts, and bands of compression ratios.

Text that repeats itself compresses far below prose of its length, random or
encoded data far above it.  Short texts compress worse, so the limits depend on
the length, and fixed chunks show a bad stretch inside an otherwise good text.
Fixed limits catch gross cases; limits from the corpus's own median and spread
at each length catch text that merely differs from its prose, such as tables
and symbol noise.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.batches import documents, map_slices, texts_of
from cardlens.operators.materialize import materialize

#: Bytes of text from which a row holds, lowest and highest ratio of compressed to plain size.
RATIO_BANDS = [
    (128, 0.40, 1.05),
    (256, 0.38, 0.85),
    (512, 0.36, 0.78),
    (1024, 0.34, 0.68),
    (2048, 0.32, 0.64),
    (4096, 0.30, 0.62),
]
#: Chunks of this many bytes, the last one ending with the text, are held to limits of their own.
CHUNK_BYTES = 2048
CHUNK_BAND = (0.20, 0.70)
ZSTD_LEVEL = 3

#: Corpus limits: length classes per doubling, and how many standard deviations
#: (at least this large, taken from the quartiles) a ratio may lie off the median.
CLASSES_PER_DOUBLING = 2
ALLOWED_DEVIATIONS = 4.5
LEAST_DEVIATION = 0.006
#: The spread of prose falls with the square root of its length: 0.025 at 256 bytes.  Many near copies can't narrow it.
LEAST_DEVIATION_OF_A_BYTE = 0.4

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text has at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    # Number the pairs first, so that codes stay small however many words there are.
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, where, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    found = np.flatnonzero(count[where] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for offset in range(3):
        covered[found + offset] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, bool]:
    """The ratio of a text of at least 128 bytes, and whether it and each chunk keep the fixed limits."""

    def ratio(part: bytes) -> float:
        return len(compressor.compress(part)) / len(part)

    band = [limits for limits in RATIO_BANDS if len(text) >= limits[0]][-1:]
    if not band:
        return None, True
    whole = ratio(text)
    low, high = CHUNK_BAND
    starts = [*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(text) % CHUNK_BYTES:
        starts.append(len(text) - CHUNK_BYTES)
    chunks = (text[at : at + CHUNK_BYTES] for at in starts)
    return whole, band[0][1] <= whole <= band[0][2] and all(low <= ratio(chunk) <= high for chunk in chunks)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and the verdict of each whole text.

    ``base_failed``: under 50 words, or more than half of them repeated.
    ``kept``: not failed, and all compression ratios lie within the fixed
    limits and those of the corpus.  A null or empty text has zero counts and
    fails.  Every input row gives one output row; ``ratio`` is null for texts
    under 128 bytes, which no compression limit holds for.
    """

    def start():
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)

        def verdict(text: bytes) -> tuple:
            words = text.split()  # bytes split at exactly the six ASCII blanks
            n_bytes = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
            characters = len(text) - int(n_bytes[0x80:0xC0].sum())
            word_chars = characters - int(n_bytes[list(BLANKS)].sum())
            n_repeat = repeated_words(words)
            failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
            return (
                len(words),
                word_chars,
                int(n_bytes[list(SYMBOLS)].sum()),
                repeated_lines(text),
                n_repeat,
                failed,
                xxhash.xxh3_64_intdigest(text) - 2**63,
                math.floor(CLASSES_PER_DOUBLING * math.log2(len(text) or 1)),
                *compression(text, compressor),
            )

        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
        names += ("text_hash", "length_class", "ratio", "in_limits")

        def work(rows):
            found = [verdict(text.encode()) for text in rows.column("text").to_pylist()]
            return {"doc_id": rows.column("doc_id")} | dict(zip(names, map(list, zip(*found))))

        return work

    measured = materialize(
        map_slices(
            texts_of(docs),
            start,
            "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
            " base_failed boolean, text_hash long, length_class int, ratio double, in_limits boolean",
        )
    )
    usual = corpus_limits(measured.where(~F.col("base_failed")))
    deviates = F.abs(F.col("ratio") - F.col("median")) > F.col("allowed")
    return measured.join(F.broadcast(usual), "length_class", "left").select(
        *[c for c in measured.columns if c not in ("text_hash", "length_class", "in_limits")],
        (~F.col("base_failed") & F.col("in_limits") & ~F.coalesce(deviates, F.lit(False))).alias("kept"),
    )


def corpus_limits(measured: DataFrame) -> DataFrame:
    """Median ratio and allowed distance from it per length class: two rows per doubling of the length.

    Each different text counts once, however many copies there are.
    """
    quartiles = F.percentile_approx("ratio", [0.25, 0.5, 0.75], 10_000).alias("q")
    least = LEAST_DEVIATION_OF_A_BYTE / F.sqrt(F.pow(F.lit(2.0), F.col("length_class") / CLASSES_PER_DOUBLING))
    # A normal distribution has its quartiles 1.349 standard deviations apart.
    deviation = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(LEAST_DEVIATION), least)
    return (
        measured.select("text_hash", "length_class", "ratio")
        .distinct()
        .groupBy("length_class")
        .agg(quartiles)
        .select("length_class", F.col("q")[1].alias("median"), (ALLOWED_DEVIATIONS * deviation).alias("allowed"))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts of all documents, to choose what a training corpus keeps."""
    return quality_verdicts(documents(spark, tables_dir))
