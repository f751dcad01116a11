"""Remove every byte of text that lies in a passage of 400 bytes found elsewhere too.

Sorting all suffixes of a large corpus would move each byte hundreds of times.
Equal passages, though, contain the same anchor: the 32-byte string with the
smallest hash.  So only anchors are counted across the corpus, and only the
surroundings of those that repeat are brought together.  There, the texts from
the anchor on are sorted by :mod:`suffixes`, and neighbours in that order show
how far two surroundings agree.  A passage quoted in very many texts would bring
too many surroundings together; the 400-byte strings around such an anchor are
counted by their hashes instead, spread over all tasks.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.batches import documents, map_slices, texts_of
from cardlens.llm.suffixes import common_prefix, ordered
from cardlens.operators.materialize import materialize

PASSAGE_BYTES = 400
ANCHOR_BYTES = 32
ANCHORS_PER_PASSAGE = PASSAGE_BYTES - ANCHOR_BYTES + 1
#: Surroundings of anchors with up to this many places are sorted in one task, those of others are hashed.
SORTED_PLACES = 2_000

RANDOM = np.random.default_rng(7).integers(1, 2**63, 261, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The low bits of a hash give way to its position, so that the smallest one can be located.
POSITION_BITS = np.uint64((1 << 30) - 1)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position and hash of each anchor, and the first and last start of the passages it is chosen for."""
    if len(text) < PASSAGE_BYTES:
        return (np.empty(0, dtype=np.int64),) * 4
    hashes = RANDOM[np.frombuffer(text, dtype=np.uint8)]
    for step, factor in zip((1, 2, 4, 8, 16), RANDOM[256:]):  # strings of 2, 4, ... 32 bytes
        hashes = hashes[:-step] * factor + hashes[step:]
    hashes ^= hashes >> np.uint64(31)
    hashes *= RANDOM[0]
    keys = (hashes & ~POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    # Smallest key of each window: the ends of two blocks that it reaches into.
    width = ANCHORS_PER_PASSAGE
    blocks = np.full(-(-len(keys) // width) * width, 2**64 - 1, dtype=np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    to_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(keys) - width + 1
    chosen = (np.minimum(to_right[:windows], to_left[width - 1 : width - 1 + windows]) & POSITION_BITS).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], windows) - 1
    return chosen[first], hashes[chosen[first]].view(np.int64), first, last


def agreements(surroundings: list[tuple[bytes, bytes]]) -> list[list[tuple[int, int]]]:
    """For different (text before reversed, text from the anchor on) pairs, how far each agrees with others.

    Returns, for each, (bytes before, bytes after) that some other one shares,
    if together they make a passage.  Of several, those that reach further back
    are listed only with what they reach forward.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in surroundings]
    furthest = [-1] * len(surroundings)
    order = ordered([after for _, after in surroundings], ANCHOR_BYTES)
    shared = [common_prefix(surroundings[a][1], surroundings[b][1]) for a, b in pairwise(order)]
    # Join neighbours from the longest agreement down.  Each set is kept in the
    # order of the texts before, where the best partner is next to a text.
    sets = {i: [(surroundings[i][0], i)] for i in order}
    set_of = {i: i for i in order}
    for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
        large, small = sorted((set_of[order[k]], set_of[order[k + 1]]), key=lambda s: -len(sets[s]))
        for entry in sets.pop(small):
            place = bisect.bisect(sets[large], entry)
            for before, other in sets[large][max(0, place - 1) : place + 1]:
                back = common_prefix(entry[0], before)
                for i in (entry[1], other):
                    if back > furthest[i]:
                        furthest[i] = back
                        if back + shared[k] >= PASSAGE_BYTES:
                            found[i].append((back, shared[k]))
            sets[large].insert(place, entry)
            set_of[entry[1]] = large
    return found


def surroundings_of(texts: DataFrame) -> DataFrame:
    """Per repeated anchor of ``texts`` (``text_key, text, repeated``) and task, each different surrounding once."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], list] = {}

        def flush() -> pa.RecordBatch:
            columns = list(zip(*[(*key, *row) for key, row in seen.items()])) or [()] * 5
            seen.clear()
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64()]
            names = ["anchor", "surrounding", "before", "bytes", "times"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for _, anchor, surrounding, position, first, part in places(batch):
                seen.setdefault((anchor, surrounding), [position - first, part, 0])[2] += 1
                if len(seen) >= 50_000:
                    yield flush()
        yield flush()

    return texts.mapInArrow(collect, "anchor long, surrounding long, before int, bytes binary, times long")


def places(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """Row, anchor, hash of the surrounding, position, start of the surrounding and its bytes."""
    for row in range(batch.num_rows):
        text = batch.column("text")[row].as_py().encode()
        position, hashes, first, last = anchors(text)
        repeated = np.isin(hashes, np.array(batch.column("repeated")[row].as_py(), dtype=np.int64))
        for p, h, start, end in zip(*(x[repeated].tolist() for x in (position, hashes, first, last))):
            part = text[start : end + PASSAGE_BYTES]
            yield row, h, xxhash.xxh3_64_intdigest(part, p - start) - 2**63, p, start, part


def shared_reaches(surroundings: DataFrame) -> DataFrame:
    """Per surrounding that shares a passage: how far ``back`` and ``ahead`` of the anchor it does."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("anchor", "surrounding", "before", "bytes", "times")
        rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names)))
        for anchor, group in groupby(rows, key=lambda r: r[0]):
            different: dict[int, list] = {}
            for _, surrounding, before, part, times in group:
                different.setdefault(surrounding, [before, part, 0])[2] += times
            out = [(anchor, s, b, len(part) - b) for s, (b, part, times) in different.items() if times > 1]
            if len(different) > 1:
                pairs = [(part[:b][::-1], part[b:]) for b, part, _ in different.values()]
                for (surrounding, (*_, times)), reaches in zip(different.items(), agreements(pairs)):
                    if times == 1:
                        out += [(anchor, surrounding, *reach) for reach in reaches]
            if out:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["anchor", "surrounding", "back", "ahead"]
                )

    partitions = int(surroundings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        surroundings.repartition(partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(solve, "anchor long, surrounding long, back int, ahead int")
    )


def counted_reaches(surroundings: DataFrame) -> DataFrame:
    """The same as :func:`shared_reaches`, found by counting hashes of all passages: no task needs a whole anchor."""

    def start():
        def work(rows):
            out = {name: [] for name in ("anchor", "surrounding", "back", "passage", "times", "previous", "next")}
            for anchor, surrounding, before, part, times in zip(*(column.to_pylist() for column in rows.columns)):
                n = len(part) - PASSAGE_BYTES + 1
                out["anchor"] += [anchor] * n
                out["surrounding"] += [surrounding] * n
                out["back"] += range(before, before - n, -1)
                out["passage"] += [xxhash.xxh3_64_intdigest(part[i : i + PASSAGE_BYTES]) - 2**63 for i in range(n)]
                out["times"] += [times] * n
                out["previous"] += [-1, *part[: n - 1]]
                out["next"] += [*part[PASSAGE_BYTES:], -1]
            return out

        return work

    passages = map_slices(
        materialize(surroundings),
        start,
        "anchor long, surrounding long, back int, passage long, times long, previous int, next int",
    )

    def goes_on(byte: str) -> Column:
        return (F.min(byte) == F.max(byte)) & (F.min(byte) >= 0)

    # All passages of a surrounding contain its anchor, so what they cover has no gaps and the outermost
    # suffice.  One that goes on alike on both sides wherever it occurs is never outermost.
    repeated = materialize(
        passages.groupBy("anchor", "passage")
        .agg(F.sum("times").alias("n"), (goes_on("previous") & goes_on("next")).alias("inner"))
        .where("n > 1 AND NOT inner")
        .select("anchor", "passage")
    )
    return (
        passages.join(repeated, ["anchor", "passage"], "left_semi")
        .groupBy("anchor", "surrounding")
        .agg(F.max("back").alias("back"), (F.lit(PASSAGE_BYTES) - F.min("back")).alias("ahead"))
    )


def anchor_places(texts: DataFrame) -> DataFrame:
    """Where the repeated anchors of ``texts`` are: ``text_key, anchor, surrounding, position``."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, h, s, p) for row, h, s, p, *_ in places(batch)]
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 4]
            columns[0] = batch.column("text_key").take(columns[0])
            yield pa.RecordBatch.from_arrays(columns, names=["text_key", "anchor", "surrounding", "position"])

    return texts.mapInArrow(locate, "text_key string, anchor long, surrounding long, position long")


def without_spans(texts: DataFrame) -> DataFrame:
    """Take the ``spans`` (``start``, ``end``) out of each text: ``text_key, n_removed, n_spans, kept_sha256``."""

    def start():
        def work(rows):
            out = {"text_key": rows.column("text_key"), "n_removed": [], "n_spans": [], "kept_sha256": []}
            for text, spans in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist()):
                text, kept, runs, done = text.encode(), [], 0, -1
                for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
                    if span["start"] > done:
                        kept.append(text[max(done, 0) : span["start"]])
                        runs += 1
                    done = max(done, span["end"])
                kept = b"".join(kept) + text[done:]
                out["n_removed"].append(len(text) - len(kept))
                out["n_spans"].append(runs)
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            return out

        return work

    return map_slices(texts, start, "text_key string, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of each text without its repeated passages.

    A byte goes if a 400-byte string that covers it also starts anywhere else,
    in the same text or another; all is judged on the texts as given.  Texts
    under 400 bytes, empty and null ones (read as empty) stay whole.  Equal
    texts of 400 bytes or more go altogether, repeated rows included.  Every
    input row gives one output row.
    """

    def start():
        def work(rows):
            texts = [text.encode() for text in rows.column("text").to_pylist()]
            return {
                "doc_id": rows.column("doc_id"),
                "n_bytes": [len(text) for text in texts],
                "text_key": [hashlib.sha256(text).hexdigest() for text in texts],
                "anchors": [anchors(text)[1] for text in texts],
            }

        return work

    rows = texts_of(docs)
    measured = materialize(map_slices(rows, start, "doc_id long, n_bytes long, text_key string, anchors array<long>"))
    long_texts = measured.where(F.col("n_bytes") >= PASSAGE_BYTES)
    # Each different text takes part once; copies are known to repeat in full.
    one_each = materialize(
        long_texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    )
    anchors_of = one_each.join(long_texts, ["text_key", "doc_id"]).select("text_key", "doc_id", F.explode("anchors").alias("anchor"))
    repeated = materialize(
        anchors_of.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > SORTED_PLACES).alias("often"))
    )
    wanted = (
        anchors_of.join(repeated, "anchor")
        .groupBy("text_key", "doc_id")
        .agg(F.collect_set("anchor").alias("repeated"), F.collect_set(F.when(F.col("often"), F.col("anchor"))).alias("often"))
    )
    texts = materialize(rows.join(wanted, "doc_id").dropDuplicates(["text_key"]))

    def around(chosen: Column) -> DataFrame:
        return surroundings_of(texts.select("text_key", "text", chosen.alias("repeated")).where(F.size("repeated") > 0))

    reaches = materialize(
        shared_reaches(around(F.array_except("repeated", "often"))).union(counted_reaches(around(F.col("often"))))
    )
    span = F.struct((F.col("position") - F.col("back")).alias("start"), (F.col("position") + F.col("ahead")).alias("end"))
    spans = anchor_places(texts).join(reaches, ["anchor", "surrounding"]).groupBy("text_key").agg(F.collect_set(span).alias("spans"))
    cut = without_spans(texts.join(spans, "text_key").select("text_key", "text", "spans"))

    nothing = hashlib.sha256(b"").hexdigest()
    known = materialize(one_each.select("text_key", "copies").join(cut, "text_key", "left"))
    copied = F.coalesce(F.col("copies") > 1, F.lit(False))
    return measured.drop("anchors").join(known, "text_key", "left").select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.lit(nothing)).otherwise(F.coalesce("kept_sha256", "text_key")).alias("kept_sha256"),
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages that occur more than once."""
    return remove_repeated_passages(documents(spark, tables_dir))
