"""Align the tokens that two tokenizers make of the same texts.

Where a token of each vocabulary ends at the same byte, both have read the
same bytes, so these ends cut a text into groups of matching tokens.  How often
two tokens end together over the whole corpus tells which of them correspond,
for instance to carry embeddings or a teacher's scores from one vocabulary to
the other.

Each task aligns its texts as Arrow tables: tokens are rows with their document
and the byte where they end, and a hash join on both finds the common ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.batches import documents, file_bytes, map_slices, texts_of
from cardlens.llm.components import stored
from cardlens.llm.packing import TextEncoder, byte_of_character

#: Characters of text whose tokens are in memory at a time; a longer text comes alone.
TEXT_AT_ONCE = 200_000
#: Documents whose links are in memory at a time.
DOCUMENTS_AT_ONCE = 1024
ALIGNED = "doc_id long, n_a long, n_b long, groups string, link_a array<int>, link_b array<int>"


def byte_level_vocabulary(vocabulary: dict[str, int]) -> pa.Array:
    """The bytes that each id of a byte-level vocabulary stands for."""
    byte_of, spelled = byte_of_character(), [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        spelled[i] = bytes(map(byte_of.__getitem__, token))
    return pa.array(spelled, pa.large_binary())


def piece_vocabulary(pieces) -> pa.Array:
    """The bytes that each piece of a SentencePiece model stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return pa.array(
        [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)],
        pa.large_binary(),
    )


def lists(rows: list[np.ndarray]) -> pa.LargeListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int64)
    return pa.LargeListArray.from_arrays(offsets, np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int32))


def texts_from(tokens: pa.LargeListArray, vocabulary: pa.Array) -> pa.Array:
    """The bytes that each list of tokens joins to."""
    spelled = vocabulary.take(tokens.values)
    ends = np.frombuffer(spelled.buffers()[1], dtype=np.int64)[: len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
    borders = pa.py_buffer(ends[tokens.offsets.to_numpy()])
    return pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, borders, spelled.buffers()[2]])


def token_ends(tokens: pa.LargeListArray, vocabulary: pa.Array, place: str) -> pa.Table:
    """One row per token: its ``document``, the byte of it where the token ends, and the token's ``place`` in ``tokens``."""
    document = pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(pc.binary_length(vocabulary).take(tokens.flatten()))
    before = pa.array(np.append(0, running.to_numpy())[tokens.offsets.to_numpy() - tokens.offsets[0].as_py()])
    end = pc.subtract(running, before.take(document))
    return pa.table({"document": document, "end": end, place: np.arange(len(end))})


def joined_groups(ids: pa.Array, places: np.ndarray) -> pa.Array:
    """Comma-joined ids of the groups that end at ``places``."""
    return pc.binary_join(pa.ListArray.from_arrays(np.append(0, places + 1).astype(np.int32), ids.cast(pa.string())), ",")


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, tokenizer_json: bytes, piece_model: bytes):
        import sentencepiece

        encoder = TextEncoder(tokenizer_json)
        self.encode = encoder.fast.encode_ordinary  # reads the strings of special tokens as plain text
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_vocabulary = byte_level_vocabulary(encoder.tokenizer.get_vocab(False))
        self.b_vocabulary = piece_vocabulary(self.pieces)

    def align(self, texts: list[str]) -> dict[str, list]:
        """The columns of :data:`ALIGNED` but ``doc_id`` for ``texts``."""
        spaced = [" " + text if text else "" for text in texts]
        a = lists([np.array(self.encode(text), dtype=np.int32) for text in spaced])
        b = lists([np.array(ids, dtype=np.int32) for ids in self.pieces.encode(texts, num_threads=1)])
        wanted = pa.array([text.encode() for text in spaced], pa.large_binary())
        same = pc.and_(pc.equal(texts_from(a, self.a_vocabulary), wanted), pc.equal(texts_from(b, self.b_vocabulary), wanted))
        same = pc.and_(same, pc.greater(pc.binary_length(wanted), 0))
        found = self.common_ends(a.filter(same), b.filter(same))
        out = {name: [empty] * len(texts) for name, empty in (("n_a", 0), ("n_b", 0), ("groups", ""), ("link_a", []), ("link_b", []))}
        for at, row in enumerate(np.flatnonzero(same.to_numpy(zero_copy_only=False)).tolist()):
            for name, column in found.items():
                out[name][row] = column[at]
        return out

    def common_ends(self, a: pa.LargeListArray, b: pa.LargeListArray) -> dict[str, list]:
        """The same for token lists that are not empty and join to the same texts."""
        ends = token_ends(a, self.a_vocabulary, "a").join(
            token_ends(b, self.b_vocabulary, "b"), ["document", "end"], join_type="inner", use_threads=False
        )
        ends = ends.sort_by("a")
        a_at, b_at = ends["a"].to_numpy(), ends["b"].to_numpy()
        a_ids, b_ids = a.flatten(), b.flatten()
        cuts = np.searchsorted(ends["document"].to_numpy(), np.arange(len(a) + 1))
        groups = pc.binary_join_element_wise(joined_groups(a_ids, a_at), joined_groups(b_ids, b_at), "|")
        link_a, link_b = a_ids.to_numpy()[a_at], b_ids.to_numpy()[b_at]
        return {
            "n_a": pc.list_value_length(a).to_pylist(),
            "n_b": pc.list_value_length(b).to_pylist(),
            "groups": pc.binary_join(pa.ListArray.from_arrays(cuts.astype(np.int32), groups), ";").to_pylist(),
            "link_a": np.split(link_a, cuts[1:-1]),
            "link_b": np.split(link_b, cuts[1:-1]),
        }


def align_tokens(docs: DataFrame, tokenizer_json: bytes, piece_model: bytes) -> DataFrame:
    """Per document its aligned tokens: ``doc_id, n_a, n_b, groups, link_a, link_b``.

    Tokenizer A reads the text with a space in front, as model B adds one
    itself.  ``groups`` lists the ids of both, as in ``a1,a2|b1;a3|b2,b3``, and
    ``link_a``, ``link_b`` hold the tokens that end each group.  A text that is
    null or empty, or that either tokenizer does not give back byte for byte,
    has no tokens.  Every input row gives one output row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def start():
        aligner = TokenAligner(*shared.value)

        def work(rows):
            out = {"doc_id": rows.column("doc_id").to_pylist()}
            texts = rows.column("text").to_pylist()
            part = np.cumsum([0, *map(len, texts)])[:-1] // TEXT_AT_ONCE
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                for name, column in aligner.align([texts[i] for i in at]).items():
                    out.setdefault(name, []).extend(column)
            return out

        return work

    return map_slices(texts_of(docs), start, ALIGNED)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            yield batch.slice(at, DOCUMENTS_AT_ONCE)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two tokens end together: ``a, b, links, best``.

    ``best`` marks the pairs with the highest count of their ``b``, ties included.
    Of two tokens that end together one is the end of the other, so there are no
    more pairs than both vocabularies have bytes, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "links": pa.array([], pa.int64())})
        for batch in slices(batches):
            a, b = (batch.column(name).flatten() for name in ("link_a", "link_b"))
            new = pa.table({"a": a, "b": b, "links": np.ones(len(a), np.int64)})
            summed = pa.concat_tables([total, new]).group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")])
            total = summed.rename_columns(["a", "b", "links"] if summed.column_names[0] == "a" else ["links", "a", "b"])
        yield from total.to_batches()

    counts = (
        aligned.select("link_a", "link_b").mapInArrow(count, "a int, b int, links long").groupBy("a", "b").agg(F.sum("links").alias("links"))
    )
    counts = stored(counts)
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("highest")).alias("best"))


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The columns of ``aligned`` but its links, with ``n_links``, ``n_best`` and ``count_sum`` of each document.

    ``counts`` are those of :func:`link_counts`, whose number is bounded by the vocabularies.
    """
    table = counts.toArrow()
    keys = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
    order = np.argsort(keys)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (keys[order], table["links"].to_numpy()[order], table["best"].to_numpy()[order])
    )
    kept = [name for name in aligned.columns if name not in ("link_a", "link_b")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, links, best = shared.value
        for batch in slices(batches):
            a, b = batch.column("link_a"), batch.column("link_b")
            at = np.searchsorted(keys, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy())
            borders = a.offsets.to_numpy() - a.offsets[0].as_py()
            sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[borders]) for values in (best, links)]
            columns = [*map(batch.column, kept), np.diff(borders).astype(np.int64), *sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=[*kept, "n_links", "n_best", "count_sum"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    return aligned.mapInArrow(score, f"{types}, n_links long, n_best long, count_sum long")


def document_alignment(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, model_file: str | None = None
) -> DataFrame:
    """How well two vocabularies correspond on each document, to judge a move from one to the other."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    tokenizer = file_bytes(tokenizer_file or os.path.join(folder, "byte_bpe_50k.json"))
    model = file_bytes(model_file or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(
        align_tokens(documents(spark, tables_dir), tokenizer, model).select(
            "doc_id", "n_a", "n_b", F.size("link_a").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "link_a", "link_b"
        )
    )
    return link_scores(aligned, link_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
