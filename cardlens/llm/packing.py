"""Pack documents into training sequences of a fixed number of tokens.

Only the counts per piece length matter for a good packing, and there are at
most as many lengths as a sequence has tokens.  So the plan is made from that
small table of counts: sequences that pieces fill exactly first (a long piece
and one, two or three others that make up its gap), then best fit for the rest.
The pieces then take their places by their number within their length.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.batches import Memo, documents, file_bytes, map_slices, texts_of
from cardlens.operators.materialize import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

#: Blanks beside a space: there, token borders depend on more than the word.
BLANK_RUN = re.compile(r" \s|\s ")
#: The parts between which byte-level tokenizers of this family never merge.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for their own bytes, the characters from
    U+0100 on for the other bytes in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Ids of a byte-level BPE tokenizer file, with the ids of frequent words kept.

    Such a tokenizer never joins characters across the start of a space that
    stands alone, so words with the space before them are encoded on their own.
    Ids are merge ranks in these files, which lets a leaner encoder do the words.
    """

    def __init__(self, tokenizer_json: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = byte_of_character()
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in self.tokenizer.get_vocab(False).items()}
        self.fast = tiktoken.Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.words = Memo(lambda word: array("I", self.fast.encode_ordinary(word)).tobytes())

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if BLANK_RUN.search(text) or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        return self.words[first] + b"".join([self.words[" " + word] for word in rest])


def tokenized_pieces(docs: DataFrame, tokenizer_json: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of each text: ``doc_id, piece, start, length, ids_crc32``.

    A text is its ids and the end-of-text id.  Texts of more than ``capacity``
    ids are cut into full pieces, of which the first may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        encoder = TextEncoder(shared.value)

        def work(rows):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = encoder.encode(text) + END_OF_TEXT.to_bytes(4, "little")
                size = len(ids) // 4
                ends = range((size - 1) % capacity + 1, size + 1, capacity)
                for piece, end in enumerate(ends):
                    begin = max(0, end - capacity) if piece else 0
                    out["doc_id"].append(doc_id)
                    out["piece"].append(piece)
                    out["start"].append(begin)
                    out["length"].append(end - begin)
                    out["ids_crc32"].append(zlib.crc32(ids[4 * begin : 4 * end]))
            return out

        return work

    return map_slices(texts_of(docs), start, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts`` pieces per length: (lengths in one sequence, how many such sequences).

    Longest pieces first, each kind of sequence is repeated until one of its
    lengths runs out, so the plan's size depends on the number of lengths only.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []

    def use(lengths: tuple[int, ...]) -> None:
        kinds, need = np.unique(lengths, return_counts=True)
        times = int((left[kinds] // need).min())
        left[kinds] -= times * need
        plan.append((lengths, times))

    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths = exact_fill(left, longest, capacity)
            if lengths is None:
                break
            use(lengths)
    return plan + best_fit(left, capacity)


def exact_fill(left: np.ndarray, longest: int, capacity: int) -> tuple[int, ...] | None:
    """``longest`` with none, one, two or three available lengths that fill its sequence exactly."""
    gap = capacity - longest
    if gap == 0:
        return (longest,)
    left[longest] -= 1
    try:
        if left[gap] > 0:
            return (longest, gap)
        if two := pair_sum(left, gap):
            return (longest, *two)
        for third in np.flatnonzero(left[:gap])[::-1].tolist():
            if 3 * third < gap:  # the longest of three is at least a third
                break
            left[third] -= 1
            two = pair_sum(left, gap - third)
            left[third] += 1
            if two:
                return (longest, third, *two)
        return None
    finally:
        left[longest] += 1


def pair_sum(left: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths with this sum, the most unequal first."""
    short = np.arange(1, total // 2 + 1)
    fits = (left[short] > 0) & (left[total - short] > (short * 2 == total))
    return (int(total - short[at]), int(short[at])) if len(short) and fits[at := int(fits.argmax())] else None


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack what is left: each piece, the longest first, into the fullest sequence that takes it."""
    gaps: list[int] = []  # sorted
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_at:
            bisect.insort(gaps, gap)
        open_at.setdefault(gap, []).append((lengths, times))

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):  # open new ones, each with as many of this length as fit
                each = min(capacity // length, count)
                put((length,) * each, count // each)
                count %= each
                continue
            gap = gaps[at]
            lengths, times = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            used = min(times, count)
            if times > used:
                put(lengths, times - used)
            put((*lengths, length), used)
            count -= used
    return [kind for kinds in open_at.values() for kind in kinds]


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """The plan as runs of equal-length pieces, sorted by length and first number.

    Run i holds the pieces ``number[i]``, ``number[i] + 1``, ... of ``length[i]``
    in the sequences ``sequence[i]``, ``sequence[i] + 1``, ... at ``offset[i]``.
    """
    runs, sequence, used = [], 0, {}
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("length", "number", "sequence", "offset"), columns))


def numbered(pieces: DataFrame) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each length, whatever share of the pieces one length has.

    Pieces are counted per length and shard first, and numbered within their
    shard from where the shards before it end.
    """
    shards = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    split = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        split.groupBy("length", "shard")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    return (
        split.withColumn("row", F.row_number().over(within) - 1)
        .join(first, ["length", "shard"])
        .withColumn("number", F.col("first") + F.col("row"))
        .drop("shard", "row", "first")
    )


def pack_documents(docs: DataFrame, tokenizer_json: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Pieces of a sequence follow each other without gaps from offset
    0.  A null or empty text is one piece holding only the end-of-text id.
    Repeated rows and null ids are packed like any others; an empty table gives
    no rows.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer_json, capacity))
    # At most one row per length, so at most ``capacity`` rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = places(plan_packing(counts, capacity))
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def start():
        runs = shared.value
        starts = runs["length"] << 48 | runs["number"]

        def work(rows):
            length, number = (rows.column(c).to_numpy() for c in ("length", "number"))
            run = np.searchsorted(starts, length << 48 | number, side="right") - 1
            kept = {c: rows.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            sequence = runs["sequence"][run] + number - runs["number"][run]
            return kept | {"sequence_id": sequence, "offset": runs["offset"][run]}

        return work

    return map_slices(
        numbered(pieces),
        start,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents, so that training steps carry next to no padding."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, tables_dir), file_bytes(tokenizer_file))
