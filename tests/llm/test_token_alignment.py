"""Token alignment against a plain loop over the tokens of both libraries.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from cardlens.llm import token_alignment
from cardlens.llm.batches import file_bytes

SCHEMA = "doc_id long, text string, groups string, links long, a int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Invented prose, code-like text, special strings, blanks, characters that one tokenizer changes, and a long text."""
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdeiorstné") for _ in range(draw.randrange(1, 9))) for _ in range(300)]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 150))) for _ in range(30)]
    odd = [None, "", " ", "  two  blanks ", "\n\nx\t=  1\r\n", "<|endoftext|> <s> </s>", "▁mark", "a\x00b", "😀 ni hao 你好", "ﬁne ½", "é", "x" * 5000]
    return prose + odd + [" ".join(draw.choice(words) for _ in range(20_000)), prose[0], prose[0]]


def brute_force(texts):
    """Per text: both token counts and the groups, found by walking over the tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in plain)}

    def spelled(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_parts, b_parts = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a], [spelled(i) for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            yield 0, 0, []
            continue
        groups, i, j, a_end, b_end, start = [], 0, 0, 0, 0, (0, 0)
        while i < len(a) or j < len(b):
            if a_end <= b_end:
                a_end, i = a_end + len(a_parts[i]), i + 1
            else:
                b_end, j = b_end + len(b_parts[j]), j + 1
            if a_end == b_end:
                groups.append((a[start[0] : i], b[start[1] : j]))
                start = (i, j)
        yield len(a), len(b), groups


def test_alignment_matches_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "g", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    files = [file_bytes(tokenizer(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(docs, *files)
    found = {r.doc_id: r for r in token_alignment.link_scores(aligned, token_alignment.link_counts(aligned)).collect()}
    expected = list(brute_force(texts))
    counts = Counter((a[-1], b[-1]) for _, _, groups in expected for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(found) == len(texts)
    for i, (n_a, n_b, groups) in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert (found[i].n_a, found[i].n_b, found[i].groups) == (n_a, n_b, written)
        assert found[i].n_links == len(links)
        assert found[i].n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert found[i].count_sum == sum(counts[link] for link in links)


def test_documents_of_a_folder(spark, scratch):
    rows = [(1, "one two", "", 0, 0), (2, None, "", 0, 0), (None, "one", "", 0, 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in token_alignment.document_alignment(spark, scratch).collect()}
    (_, _, groups), *_ = brute_force(["one two"])
    written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
    assert found[1].groups_sha256 == hashlib.sha256(written.encode()).hexdigest()
    assert (found[2].n_a, found[2].n_groups, found[2].groups_sha256) == (0, 0, "")
    assert found[None].n_a == 1


def test_an_empty_table_has_no_alignment(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert token_alignment.document_alignment(spark, scratch).collect() == []
