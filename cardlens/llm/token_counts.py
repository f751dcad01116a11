"""Exact unigram token counts without building the tokens.

A unigram tokenizer splits each word into the vocabulary pieces with the
highest total score.  Only the number of pieces is needed here, so the search
carries two numbers per position: the best score so far and its piece count.
"""

from __future__ import annotations

import os

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from cardlens.llm.batches import Memo, documents, map_slices, texts_of

#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"


class PieceCounter:
    """Counts the pieces of the best split of a word under ``vocabulary`` (piece, score) rows.

    Ties go to the split whose last piece starts earliest, at every position.
    A character that no single-character piece covers may stand alone as
    unknown and counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        size = len(word)
        best = [0.0] + [float("-inf")] * size
        pieces = [0] * (size + 1)
        done = 0  # positions up to here have been offered their unknown character
        for last, (length, score) in self.matches.iter(word):
            end = last + 1
            while done < end - 1:
                done += 1
                self._offer_unknown(word, done, best, pieces)
            # Matches with one end come longest first, so ">" keeps the earliest start.
            start = end - length
            if best[start] + score > best[end]:
                best[end], pieces[end] = best[start] + score, pieces[start] + 1
        while done < size:
            done += 1
            self._offer_unknown(word, done, best, pieces)
        return pieces[size]

    def _offer_unknown(self, word: str, end: int, best: list[float], pieces: list[int]) -> None:
        char = word[end - 1]
        if char not in self.single and best[end - 1] + self.unknown > best[end]:
            best[end] = best[end - 1] + self.unknown
            pieces[end] = pieces[end - 1] + len(char.encode())


def piece_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The (piece, score) rows of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` (long) of each whole text under a unigram vocabulary.

    Spaces become the mark U+2581, one is put in front unless the text starts
    with one, and every mark starts a new word; words are counted on their own
    and their counts summed.  A null or empty text has no tokens.  Every input
    row gives one output row, repeated rows and null ids included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        counter = PieceCounter(shared.value)
        count_of = Memo(lambda rest: counter.count(SPACE + rest)).__getitem__

        def work(rows):
            out = []
            for text in rows.column("text").to_pylist():
                marked = text.replace(" ", SPACE)
                words = marked.split(SPACE)
                out.append(sum(map(count_of, words[1:] if marked.startswith(SPACE) else words)) if text else 0)
            return {"doc_id": rows.column("doc_id"), "n_tokens": out}

        return work

    return map_slices(texts_of(docs), start, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents, to plan budgets and mixes before encoding.

    The pieces and scores of ``model_file`` (by default the piece model in the
    folder ``TOKENIZER_DIR``) serve as the unigram vocabulary.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, tables_dir), piece_vocabulary(model_file))
