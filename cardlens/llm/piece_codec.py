"""SentencePiece encoding and decoding of merge-type (BPE) models.

Merging symbol by symbol needs a priority queue per text.  The encoder here
walks the text once instead: it takes the longest piece at each position,
checks that merging would keep it apart from the piece before it, and goes
back to a shorter piece where it would not.  A sequence in which all
neighbours are compatible is exactly what merging gives.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from itertools import chain, groupby

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cardlens.llm.batches import Memo, documents, file_bytes, map_slices, texts_of

SPACE = "▁"
#: A run of marks and what follows it up to the next one: no piece reaches across its borders.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

codecs.register_error("each-byte-unknown", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Encodes texts to the ids of a SentencePiece BPE model with byte fallback, and back."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        pieces = {sp.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that reach across words are not supported")
        # Pieces of marks alone share the lowest score: they merge last, from the left.
        self.longest_run = max(len(p) for p in pieces if not p.strip(SPACE))
        self.ids = {p: i for p, i in pieces.items() if len(p) == 1 or p.strip(SPACE)}
        self.score = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}  # of pieces whose merges come in the order of their scores
        for piece in self.ids:
            last: list[str] = []
            if self._merge(list(piece), last) == [piece]:  # others never come out of merging
                self.matches.add_word(piece, (piece, len(piece) - 1))
                if all(len(x) == 1 or x in self.halves and self.score[x] > self.score[piece] for x in last):
                    self.halves[piece] = tuple(last)
        self.shorter = {p: next((q for n in range(len(p) - 1, 0, -1) if (q := p[:n]) in self.matches), None) for p in self.ids}
        self.matches.make_automaton()
        self.compatible = Memo(self._stay_apart)
        self.id_bytes = Memo(lambda char: array("I", [self.byte_ids[b] for b in char.encode()]).tobytes())
        self.id_bytes.update({p: array("I", [i]).tobytes() for p, i in pieces.items()})
        self.surface = [b""] * len(ids)
        for i in plain:
            self.surface[i] = sp.id_to_piece(i).replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.surface[sp.unk_id()] = " ⁇ ".encode()
        self.silent = {i for i in ids if sp.is_control(i)}
        self.units = Memo(self._encode_unit)

    def _merge(self, symbols: list[str], last: list[str] | None = None) -> list[str]:
        """Merge neighbours, the best-scored piece first and from the left, until none is left.

        ``last`` takes the two parts of the last merge.
        """
        while len(symbols) > 1:
            best, at = max((self.score.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if best == -np.inf:
                break
            if last is not None:
                last[:] = symbols[-at : -at + 2]
            symbols[-at : -at + 2] = [symbols[-at] + symbols[-at + 1]]
        return symbols

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of two pieces gives these two pieces again.

        Takes back the merges on both sides of the border, the latest first.
        Merging would have crossed the border if, at any such moment, the two
        parts beside it made a piece that was due before the merge taken back.
        """
        left, right = pair
        score, halves = self.score, self.halves
        if len(left) > 1 and left not in halves or len(right) > 1 and right not in halves:
            return self._merge([*left, *right]) == [*pair]
        due, from_left = -np.inf, False
        while True:
            across = score.get(left + right)
            if across is not None and (across > due or across == due and from_left):
                return False
            if len(right) > 1 and (len(left) == 1 or score[right] <= score[left]):
                due, from_left, right = score[right], True, halves[right][0]
            elif len(left) > 1:
                due, from_left, left = score[left], False, halves[left][1]
            else:
                return True

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text with at most one mark, at its start."""
        size = len(text)
        longest = list(text)  # piece from each position on; unknown characters stand alone
        for last, (piece, before) in self.matches.iter(text):
            longest[last - before] = piece  # matches with one start come shortest first
        shorter, compatible = self.shorter, self.compatible
        failed = bytearray(size // 8 + 1)  # one bit a position from which no way led on
        taken: list[str] = []
        at, piece, previous = 0, longest[0], None
        while True:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (previous is None or compatible[previous, piece]):
                    break
                piece = shorter.get(piece)
            if piece:
                taken.append(piece)
                if end == size:
                    return taken
                at, previous, piece = end, piece, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= len(piece)
                previous = taken[-1] if taken else None

    def _encode_unit(self, unit: str) -> bytes:
        body = unit.lstrip(SPACE)
        marks = len(unit) - len(body)
        pieces = self._pieces(SPACE + body if marks else body)
        if marks > 1 or pieces[0] == SPACE:
            alone = marks - 1 + (pieces[0] == SPACE)
            full, rest = divmod(alone, self.longest_run)
            runs = [SPACE * self.longest_run] * full + [SPACE * rest] * (rest > 0)
            pieces = runs + pieces[pieces[0] == SPACE :]
        return b"".join(map(self.id_bytes.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Ids (unsigned 32-bit) of ``text`` between the begin and end ids."""
        units = UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []
        body = b"".join(map(self.units.__getitem__, units))
        return np.concatenate([[self.begin], np.frombuffer(body, dtype=np.uint32), [self.end]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: begin and end ids are silent, and the mark put in front when encoding goes."""
        ids = ids.tolist()
        parts = [ids[ids[:1] == [self.begin] : len(ids) - (ids[-1:] == [self.end])]]
        if not self.silent.isdisjoint(parts[0]):  # bytes on both sides of a silent id make no character
            parts = [list(part) for silent, part in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join(
            b"".join(map(self.surface.__getitem__, part)).decode("utf-8", "each-byte-unknown") for part in parts
        )
        first = next(chain.from_iterable(parts), None)
        return text[1:] if text[:1] == " " and first not in self.byte_ids else text


def piece_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each whole text, decode the ids, and return digests of both.

    Columns: ``doc_id``, ``n_tokens`` (begin and end ids included),
    ``ids_sha256`` (of the little-endian unsigned 32-bit ids) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  A null text counts as
    empty: two ids.  Every input row gives one output row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        codec = PieceCodec(shared.value)

        def work(rows):
            out = {"doc_id": rows.column("doc_id"), "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in rows.column("text").to_pylist():
                ids = codec.encode(text)
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            return out

        return work

    return map_slices(
        texts_of(docs), start, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Round-trip digests of all documents, to verify an encoded corpus against its texts."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_round_trip(documents(spark, tables_dir), file_bytes(model_file))
