"""Text operators against brute-force versions on small rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from cardlens.llm import (
    line_dedup,
    ngram_join,
    packing,
    passage_dedup,
    personal_data,
    piece_codec,
    quality,
    token_counts,
    toxicity,
    vector_search,
)
from cardlens.llm.batches import file_bytes
from cardlens.llm.suffixes import ordered

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, n_chars long, text_key string, entry long, strict string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, ids=None):
    rows = [(i, t, 7, "k", 1, "s") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Prose of invented words with exact copies, near copies, quoted passages, blanks, nulls and a long text."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeiorstné") for _ in range(draw.randrange(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ".", ",\n"]) for _ in range(n))

    out = [prose(draw.randrange(1, 220)) for _ in range(40)]
    passage = prose(120)
    out += [prose(30) + " " + passage + " " + prose(20) for _ in range(4)]
    out += [out[3], out[3], out[7], passage + passage]
    for _ in range(12):
        edited = out[41].split(" ")
        for _ in range(draw.randrange(1, 6)):
            edited[draw.randrange(len(edited))] = draw.choice(words)
        out.append(" ".join(edited))
    return out + [None, "", " ", "\n\n", "Ab", "aB", "one two three four", "a" * 3000, " " * 50, prose(9000), "😀 ▁x\x00 　"]


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_match_the_unigram_tokenizer(spark, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.piece_vocabulary(tokenizer("piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(vocabulary, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    found = rows_by_id(token_counts.count_tokens(table(spark, texts), vocabulary))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(exact.encode(t or "").ids) for i, t in enumerate(texts)}


def test_piece_codec_matches_the_library(spark, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = rows_by_id(piece_codec.piece_round_trip(table(spark, texts), file_bytes(tokenizer("piece_bpe_32k.model"))))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_piece_codec_decodes_any_ids_as_the_library_does():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    codec = piece_codec.PieceCodec(file_bytes(tokenizer("piece_bpe_32k.model")))
    draw = random.Random(5)
    for _ in range(2000):
        ids = [draw.choice([1, 2, draw.randrange(3, 259), draw.randrange(259, 32000)]) for _ in range(draw.randrange(9))]
        assert codec.decode(np.array(ids, dtype=np.uint32)) == library.decode(ids)


def test_packing_places_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(table(spark, texts), file_bytes(tokenizer("byte_bpe_50k.json"))).collect()
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids, end = exact.encode(text or "", add_special_tokens=False).ids + [0], 0
        for place, (piece, start, length, crc) in enumerate(pieces[i]):
            assert (piece, start) == (place, end)
            end += length
            assert crc == zlib.crc32(np.array(ids[start:end], dtype="<u4").tobytes())
            assert length == packing.SEQUENCE_TOKENS or place == 0
        assert end == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    full = sum(r["length"] == packing.SEQUENCE_TOKENS for r in rows)
    assert len(sequences) <= full + -(-sum(r["length"] for r in rows if r["length"] < 2048) // 2048) + 1


def test_packing_plan_uses_all_pieces():
    draw = random.Random(1)
    for _ in range(50):
        counts = {draw.randrange(1, 65): draw.randrange(1, 500) for _ in range(draw.randrange(1, 30))}
        used = Counter()
        for lengths, times in packing.plan_packing(counts, 64):
            assert sum(lengths) <= 64
            for length in lengths:
                used[length] += times
        assert used == counts


def test_suffixes_are_ordered():
    draw = random.Random(2)
    for _ in range(200):
        texts = ["".join(draw.choice("ab") for _ in range(draw.randrange(60))).encode() for _ in range(30)]
        texts += [t + b"a" * draw.randrange(3) for t in texts[:10]]
        assert [texts[i] for i in ordered(texts)] == sorted(texts)


def test_repeated_passages_match_brute_force(spark, texts):
    found = rows_by_id(passage_dedup.remove_repeated_passages(table(spark, texts)))
    encoded = [(t or "").encode() for t in texts]
    starts = Counter(b[k : k + 400] for b in encoded for k in range(len(b) - 399))
    for i, text in enumerate(encoded):
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if starts[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        assert tuple(found[i])[1:] == (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())


def test_a_passage_quoted_very_often_is_not_gathered_in_one_task(spark, monkeypatch):
    draw = random.Random(5)

    def letters(n):
        return "".join(draw.choices("abcdefghij ", k=n))

    passage, longer = letters(450), letters(60)
    # Every third text quotes 60 bytes more.
    texts = [f"{letters(300)}#{passage}{longer if i % 3 == 0 else ''}#{letters(300)}" for i in range(2_400)]
    gathered = []
    sort = passage_dedup.shared_reaches

    def watched(surroundings):
        gathered.extend(r["count"] for r in surroundings.groupBy("anchor").count().collect())
        return sort(surroundings)

    monkeypatch.setattr(passage_dedup, "shared_reaches", watched)
    found = rows_by_id(passage_dedup.remove_repeated_passages(table(spark, texts)))
    assert max(gathered, default=0) <= 2_000
    counts = Counter(text[i : i + 400] for text in texts for i in range(len(text) - 399))
    for i, text in enumerate(texts):
        gone = {j for at in range(len(text) - 399) if counts[text[at : at + 400]] > 1 for j in range(at, at + 400)}
        kept = "".join(c for j, c in enumerate(text) if j not in gone)
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (len(gone), 1)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def components_in_python(texts):
    """Number of shingles and smallest linked document of each text."""
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def letters_of_one_form(n):
    """Made-up letters: 120 words of a form with few words changed, then the letter's own. Most pairs are near the limit."""
    draw = random.Random(12)
    letters = []
    for i in range(n):
        words = [f"form{k}" for k in range(120)]
        for _ in range(draw.randrange(3)):
            words[draw.randrange(120)] = f"changed{draw.randrange(4)}"
        letters.append(" ".join(words + [f"own{i}x{k}" for k in range(draw.randrange(4, 26))]))
    return letters


def test_near_duplicates_match_brute_force(spark, texts):
    for rows in (texts, letters_of_one_form(150)):
        found = rows_by_id(ngram_join.near_duplicates(table(spark, rows)))
        assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == components_in_python(rows)


def test_letters_that_share_only_their_form_ask_nothing(spark):
    form = " ".join(f"form{k}" for k in range(100))
    letters = [(i, f"{form} " + " ".join(f"own{i}x{k}" for k in range(20))) for i in range(60)]
    sets = ngram_join.token_sets(spark.createDataFrame(letters, "entry long, text string"))
    one_group = sets.select("entry", F.lit(0).cast("long").alias("group"), F.lit(1).alias("weight"), F.lit(True).alias("alone"))
    assert ngram_join.entries_with_questions(one_group, sets).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, v) for i, v in enumerate(np.round(draw.normal(size=(300, 20)), 1).tolist())]
    odd = [(300, None), (301, [None] * 20), (302, [float("nan")] * 20), (303, [1.0, 2.0]), (304, [])]
    df = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<double>").repartition(3)
    found = {tuple(r) for r in vector_search.nearest(df.where("vec_id % 50 = 0"), df).collect()}
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert found == expected


def test_quality_counts_match_brute_force(spark, texts):
    found = rows_by_id(quality.quality_verdicts(table(spark, texts + ["spam ham " * 200])))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + o for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for o in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i])[1:6] == expected
        assert found[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert not found[len(texts)]["kept"]


def test_a_bad_end_of_a_text_breaks_the_quality_limits():
    draw = random.Random(9)
    text = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(4_000)).encode()[: 10 * 2048]
    compressor = zstandard.ZstdCompressor(level=quality.ZSTD_LEVEL)
    assert quality.compression(text, compressor)[1]
    assert quality.compression(text + text[:1_900], compressor)[1]
    assert not quality.compression(text + (b"buy now " * 300)[:1_900], compressor)[1]


def test_copies_do_not_narrow_the_quality_limits(spark):
    draw = random.Random(8)

    def prose(letters):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(70))

    # Fewer letters compress better, so the ratios differ.
    texts = [prose("abcdefghijklmnopqrstuvwxyz"[: 7 + i % 6]) for i in range(60)]
    alone = rows_by_id(quality.quality_verdicts(table(spark, texts)))
    copied = rows_by_id(quality.quality_verdicts(table(spark, texts + texts[:1] * 300)))
    assert all(alone[i]["kept"] for i in range(60))
    assert all(copied[i]["kept"] for i in range(60))


def test_later_repeats_of_three_lines_go(spark):
    texts = ["a\nb\nc\nd", "x\na\n\nb\n c \ny", "a\nb", None, "", "a\nb\nc\nd", "q\nq\nq\nq\nq"]
    found = rows_by_id(line_dedup.remove_repeated_lines(table(spark, texts)))
    assert [found[i]["text"] for i in range(len(texts))] == ["a\nb\nc\nd", "x\ny", "a\nb", None, "", "", "q"]
    kept = line_dedup.keep_new_lines(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 6]


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(13)
    texts = ["\n".join(draw.choice(["a", "b", " b", "c", "", "d"]) for _ in range(draw.randrange(60))) for _ in range(80)]
    seen, expected = set(), []
    for text in texts:
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        covered = set()
        for first, middle, last in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[i].strip(" ") for i in (first, middle, last))
            if window in seen:
                covered |= set(range(first, last + 1))
            seen.add(window)
        expected.append(("\n".join(line for i, line in enumerate(lines) if i not in covered), len(lines), len(covered)))
    found = rows_by_id(line_dedup.remove_repeated_lines(table(spark, texts)))
    assert [tuple(found[i])[1:] for i in range(len(texts))] == expected


def strict_in_python(text: str) -> list[str]:
    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(number) <= 19 and luhn(number),
                "phone": 9 <= len(number) <= 15,
            }
            if good[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_strict_personal_data_matches_brute_force(spark):
    draw = random.Random(8)
    parts = ["a@b.c", "x.y+1@m-1.org.uk", "@", "a@b", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (499) 555-6503", "+44 20", "é😀", ".", " ", "-", "7", "\n", "007.1.1.1"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(300)]
    texts += [None, "", "1" * 20000, "a" * 20000, "1.1" * 9000, "+1" + " " * 20000]
    found = rows_by_id(personal_data.find_personal_data(table(spark, texts)))
    for i, text in enumerate(texts):
        expected = strict_in_python(text or "")
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert set(expected) <= set(found[i]["spans"].split(",")) or not expected
        assert found[i]["n_email"] == sum(x.startswith("email") for x in expected)


def test_loose_addresses_and_phone_numbers_are_masked(spark):
    draw = random.Random(4)

    def digits(n):
        return "".join(draw.choices("0123456789", k=n))

    # Made-up addresses and numbers, strict ones to learn from and loose ones to find.
    strict = [
        f"mail {''.join(draw.choices('abcdefgh', k=draw.randrange(2, 9)))}@mail.org or call +49 {digits(3)} {digits(7)} now"
        for _ in range(400)
    ]
    loose = ["jo (at) mail.org", "jo[at]mail.org", "Jo AT mail DOT org", "06 12 34 56 78", "030 12345678", "0171 1234567"]
    plain = ["01 02 03 04 05 06 07 08", "on 01.02.2003 04:30", "look at this. Then go"]
    rows = rows_by_id(personal_data.redact(table(spark, [f"contact: {t} today" for t in loose + plain] + strict)))
    tags = ["[EMAIL]"] * 3 + ["[PHONE]"] * 3
    assert [rows[i]["text"] for i in range(9)] == [f"contact: {t} today" for t in tags + plain]


def test_a_long_table_of_numbers_is_searched(spark):
    """A made-up text of over a megabyte, half plain numbers and half addresses; the work must not grow with their square."""
    draw = random.Random(9)
    parts = [str(draw.randrange(10**6, 10**9)) if i % 2 else f"10.{draw.randrange(256)}.7.{i % 256}" for i in range(100_000)]
    text = " ".join(parts)
    examples = spark.createDataFrame([(1, "no examples")], "doc_id long, text string")
    found = personal_data.personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"), examples)
    spans = found.selectExpr("inline(filter(strict, s -> s.kind = 'ip'))").select("start", "end").collect()
    assert [(r.start, r.end) for r in spans] == [m.span() for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text)]


def test_spans_apart_from_others(spark):
    from pyspark.sql import functions as F

    draw = random.Random(10)

    def spans():
        """Spans that do not overlap each other, made up."""
        borders = sorted(draw.sample(range(60), 2 * draw.randrange(8)))
        return [(a, b) for a, b in zip(borders[::2], borders[1::2])]

    rows = [(spans() + spans(), spans()) for _ in range(200)]
    schema = "a array<struct<start: int, end: int>>, b array<struct<start: int, end: int>>"
    found = spark.createDataFrame(rows, schema).select("a", "b", personal_data.apart(F.col("a"), F.col("b")).alias("c")).collect()
    for r in found:
        assert sorted(r.c) == sorted(x for x in r.a if not any(x.start < y.end and y.start < x.end for y in r.b))


def test_best_of_overlapping_spans_matches_brute_force(spark):
    from pyspark.sql import functions as F

    draw = random.Random(11)

    def spans(kind, gap):
        """Made-up spans of one kind, which never overlap each other."""
        at, out = 0, []
        for _ in range(draw.randrange(30)):
            start = at + draw.randrange(gap)
            at = start + draw.randrange(8, 40)
            out.append((draw.randrange(4) / 2, (kind, start, at)))
        return out

    rows = [(spans("email", 90) + spans("ip", 40) + spans("phone", 20),) for _ in range(100)]
    schema = "a array<struct<score: double, span: struct<kind: string, start: int, end: int>>>"
    df = spark.createDataFrame(rows, schema)
    for r in df.select("a", personal_data.best_of_overlapping(F.col("a")).alias("best")).collect():
        expected = [
            c.span for c in r.a if not any(c.span.start < o.span.end and o.span.start < c.span.end and o > c for o in r.a)
        ]
        assert sorted(r.best) == sorted(expected)


def test_masked_text_matches_brute_force(spark):
    """Made-up spans that may overlap, in texts longer than a block; a union of spans gets the first one's tag."""
    from pyspark.sql import functions as F

    draw = random.Random(12)
    rows = []
    for n in [1, 5, 999, 1000, 1001, 2000, 5003] * 6:
        text = "".join(draw.choices("ab é😀\n", k=n))
        starts = [draw.randrange(n) for _ in range(draw.randrange(1, 12))]
        rows.append((text, [(draw.choice(["ip", "card"]), a, min(n, a + draw.randrange(1, 1500))) for a in starts]))
    df = spark.createDataFrame(rows, "text string, spans array<struct<kind: string, start: int, end: int>>")
    for r in df.select("*", personal_data.masked(F.col("text"), F.col("spans")).alias("masked")).collect():
        out, done = [], 0
        for start, end, kind in sorted((s.start, s.end, s.kind) for s in r.spans):
            if start >= done:
                out.append(r.text[done:start] + f"[{kind.upper()}]")
            done = max(done, end)
        assert r.masked == "".join(out) + r.text[done:]


def test_a_long_table_of_addresses_is_masked(spark):
    """A made-up text of over a megabyte with 50,000 addresses; the work must not grow with their square."""
    rows = [(i, f"row {i} 10.{i % 256}.7.{i % 199}" if i % 2 else f"row {i}") for i in range(100_000)]
    text = " ".join(part for _, part in rows)
    masked = personal_data.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert masked == " ".join(f"row {i} [IP]" if i % 2 else f"row {i}" for i, _ in rows)


def test_rare_examples_are_found_among_all_documents(spark, monkeypatch):
    """Made-up addresses in few of many documents: the sample is drawn from those that hold some."""
    monkeypatch.setattr(personal_data, "TRAINING_DOCUMENTS", 30)
    texts = ["version 1.2 of nothing @ all"] * 600 + [f"mail jo{i}@mail.org now" for i in range(30)]
    examples = personal_data.training_examples(table(spark, texts))
    assert examples.where("label = 1").select("x").count() == 30 * 4


def test_redaction_replaces_spans(spark):
    texts = ["mail a@b.org now", None, "nothing", "😀 10.1.2.3, +1 (499) 555-6503."]
    df = personal_data.redact(table(spark, texts))
    assert df.columns == table(spark, texts).columns
    found = rows_by_id(df)
    assert [found[i]["text"] for i in range(4)] == ["mail [EMAIL] now", None, "nothing", "😀 [IP], [PHONE]."]


def test_toxicity_tolerates_inserted_characters(texts):
    prose = [t for t in texts if t and 50 < len(t) < 5000]
    insults = ["blockhead", "numbskull", "dimwit"]
    labelled = [(t, 0) for t in prose] + [(f"{t}. You {insults[k % 3]} there", 1) for k, t in enumerate(prose)]
    model = toxicity.train(labelled)
    assert model.probability("Well, you numbskull there") > 0.5 > model.probability(prose[0])
    assert model.word_score["num-bskull"] > 0.2 * model.word_score["numbskull"] > 0
    assert model.worst("n u m b s k u l l") == pytest.approx(model.worst("numbskull"))
    assert toxicity.train([("only clean", 0)]) is None


def test_toxicity_scores_every_row(spark, texts):
    scores = rows_by_id(toxicity.toxicity_scores(table(spark, texts), toxicity.train([("clean words here", 0), ("vile words here", 1)])))
    assert set(scores) == set(range(len(texts)))
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scores.values())


def test_toxicity_learns_from_labelled_documents(spark):
    texts = [f"number {k} is fine" if k % 4 else f"number {k} is vile" for k in range(80)] + [None]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(80)] + [(None, 1), (80, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert model.probability("this is vile") > 0.5 > model.probability("this is fine")
    assert {r["doc_id"] for r in toxicity.keep_clean(docs, labels).collect()} == {k for k in range(81) if k % 4 or k == 80}
    assert toxicity.learn(docs, labels.where("toxic = 0")) is None
    assert toxicity.learn(docs, labels.limit(0)) is None


def test_empty_tables_and_missing_ids(spark):
    vocabulary = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0)]
    pieces, bpe = file_bytes(tokenizer("piece_bpe_32k.model")), file_bytes(tokenizer("byte_bpe_50k.json"))
    operators = [
        lambda d: token_counts.count_tokens(d, vocabulary),
        lambda d: piece_codec.piece_round_trip(d, pieces),
        lambda d: packing.pack_documents(d, bpe),
        passage_dedup.remove_repeated_passages,
        ngram_join.near_duplicates,
        quality.quality_verdicts,
        line_dedup.remove_repeated_lines,
        personal_data.find_personal_data,
        lambda d: toxicity.toxicity_scores(d, None),
    ]
    for operator in operators:
        assert operator(table(spark, [])).collect() == []
        assert len(operator(table(spark, ["a b", "a b", None], [None, 4, 4])).collect()) == 3
