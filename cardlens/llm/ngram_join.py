"""Near-duplicate documents: a Jaccard join on word shingles by groups of similar documents.

1. Documents with equal shingle sets become one entry.
2. Min-hash keys bring similar entries together.  Each is compared with the
   most central entry of its keys, which links most copies of a text.  Linked
   entries form a group; others join the group of the centre they are nearest to.
3. An entry that shares a rare token with another group asks that group, and one
   without links asks its own if it shares one there.  A matrix of tokens and groups
   bounds how much the entry can have in common with any member, and only groups
   within the bound are opened.
4. Askers and members of an opened group meet in blocks of bounded size, as the
   product of two matrices.  So a text beside a thousand near copies costs a few
   rows and not a thousand.

Every link that is reported was verified on whole shingle sets.  A pair at the
limit of similarity misses all keys with a probability of 3e-10.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.batches import Memo, documents, map_slices, texts_of
from cardlens.llm.components import connected_components
from cardlens.operators.materialize import materialize

SHINGLE_WORDS = 5
#: Two sets are linked when 100 * intersection >= this * union.
SIMILAR_PERCENT = 75
#: Keys per document, and min-hashes in each: 0.75 ** 3 is the chance to share one.
KEYS = 40
HASHES_PER_KEY = 3
LEAST_SHARED_KEYS = 3
#: Columns of the token matrix; tokens share them by their hash.
MATRIX_BITS = 4096
FREQUENT_TOKENS = 1 << 17
#: Tokens in a block of entries, on average; each entry counts for ENTRY_TOKENS more, which bounds their number.
BLOCK_TOKENS = 1 << 15
ENTRY_TOKENS = 64

MIX = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS + HASHES_PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PERMUTATIONS = np.random.default_rng(6).integers(1, 2**63, KEYS * HASHES_PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def mixed(columns: list[np.ndarray], factors: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit hash per row of ``columns``, which depends on their order."""
    out = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for column, factor in zip(columns, factors):
        out = (out ^ column) * factor
        out ^= out >> np.uint64(29)
    return out


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the word 5-grams of a text, A-Z in lower case.

    A text with one to four words has one shingle of all of them, one without words none.
    """
    words = text.encode().lower().split()  # bytes: exactly A-Z and the six ASCII blanks
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(words))
    return np.unique(mixed([hashes[k : len(words) - size + 1 + k] for k in range(size)], MIX))


def similarity_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys that two sets share with a probability of their similarity to the power of three, each."""
    least = np.full(len(PERMUTATIONS), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(tokens), 1024):
        least = np.minimum(least, (tokens[at : at + 1024, None] * PERMUTATIONS).min(axis=0))
    return mixed([np.arange(KEYS, dtype=np.uint64), *least.reshape(HASHES_PER_KEY, KEYS)], MIX)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``entry`` (hash of the whole set, null if empty) and ``keys``."""

    def start():
        def work(rows):
            out = {"doc_id": rows.column("doc_id"), "n_shingles": [], "entry": [], "keys": []}
            for text in rows.column("text").to_pylist():
                tokens = shingles(text)
                out["n_shingles"].append(len(tokens))
                out["entry"].append(xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63 if len(tokens) else None)
                out["keys"].append(similarity_keys(tokens).view(np.int64) if len(tokens) else None)
            return out

        return work

    return map_slices(texts_of(docs), start, "doc_id long, n_shingles long, entry long, keys array<long>")


def token_sets(docs: DataFrame) -> DataFrame:
    """For documents with an ``entry`` column: their ``tokens`` (sorted 64-bit hashes, packed), ``size`` and ``bits``.

    ``bits`` is the set as a row of the token matrix: 64 words in which each token sets the bit it hashes to.
    """

    def start():
        def work(rows):
            out = {"entry": rows.column("entry"), "tokens": [], "size": [], "bits": []}
            for text in rows.column("text").to_pylist():
                tokens = shingles(text)
                marked = np.zeros(MATRIX_BITS, dtype=np.uint8)
                marked[tokens % np.uint64(MATRIX_BITS)] = 1
                out["tokens"].append(tokens.tobytes())
                out["size"].append(len(tokens))
                out["bits"].append(np.packbits(marked).view(np.int64))
            return out

        return work

    return map_slices(docs.select("entry", "text"), start, "entry long, tokens binary, size int, bits array<long>")


def similar(overlap, union):
    """Whether sets are similar enough, for numbers or arrays of them."""
    return 100 * overlap >= SIMILAR_PERCENT * union


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose token sets are similar enough."""
    both = pairs.join(sets.select(F.col("entry").alias("a"), F.col("tokens").alias("tokens_a")), "a").join(
        sets.select(F.col("entry").alias("b"), F.col("tokens").alias("tokens_b")), "b"
    )

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("tokens_a"), batch.column("tokens_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                shorter, longer = sorted((len(a), len(b)))
                if not similar(shorter, longer):
                    keep.append(False)
                    continue
                merged = np.concatenate((a, b))
                merged.sort(kind="stable")  # two sorted runs
                overlap = int((merged[1:] == merged[:-1]).sum())
                keep.append(similar(overlap, len(merged) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "tokens_a", "tokens_b").mapInArrow(compare, "a long, b long")


def frequent_tokens(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that most sets have (at most :data:`FREQUENT_TOKENS`, sorted) and about how many do.

    They only decide the order in which tokens are looked at, not the result.
    """

    def count(batches):
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in batch.column("tokens")]
            tokens, times = np.unique(np.concatenate(found or [np.empty(0, dtype=np.int64)]), return_counts=True)
            often = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(tokens[often]), pa.array(times[often])], names=["token", "n"])

    counts = sets.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).toArrow()
    tokens, times = (rows.column(c).to_numpy() for c in ("token", "n"))
    order = np.argsort(tokens)
    return tokens[order], times[order]


def rare_tokens(sets: DataFrame) -> DataFrame:
    """``entry`` and ``token`` for the rarest quarter of each set, and whether it is among the ``rarest`` seventh.

    A similar set lacks at most a quarter of the tokens, and at most a seventh if it
    is no smaller.  So the rarest token that two similar sets share is in the quarter of
    both and in the seventh of the smaller one.  Text that many documents quote
    brings none of them together unless it is most of them.
    """
    shared = sets.sparkSession.sparkContext.broadcast(frequent_tokens(sets))

    def choose(batches):
        known, times = shared.value
        for batch in batches:
            for entry, packed in zip(batch.column("entry").to_pylist(), batch.column("tokens")):
                tokens = np.frombuffer(packed.as_buffer(), dtype=np.int64)
                place = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                often = np.where(known[place] == tokens, times[place], 0) if len(known) else np.zeros(len(tokens))
                size, least = (
                    len(tokens) - -(-len(tokens) * share // whole) + 1
                    for share, whole in ((SIMILAR_PERCENT, 100), (2 * SIMILAR_PERCENT, 100 + SIMILAR_PERCENT))
                )
                chosen = [np.full(size, entry), tokens[np.lexsort((tokens, often))[:size]], np.arange(size) < least]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in chosen], names=["entry", "token", "rarest"])

    return sets.select("entry", "tokens").mapInArrow(choose, "entry long, token long, rarest boolean")


def placed_entries(sets: DataFrame, linked: DataFrame, stars: DataFrame) -> DataFrame:
    """Per ``entry`` its ``component`` of links, its ``group`` of similar entries, and the group's ``weight``.

    Linked entries form a group.  An entry without links is ``alone`` and joins
    the group of the centre with which it shares most keys.
    """
    nearest = stars.groupBy("b").agg(F.max(F.struct("n", "a"))["a"].alias("centre"))
    nearest = nearest.join(linked, F.col("centre") == F.col("node"), "left").select(
        F.col("b").alias("entry"), F.coalesce("component", "centre").alias("near")
    )
    placed = materialize(
        sets.select("entry", "size")
        .join(linked, F.col("entry") == F.col("node"), "left")
        .join(nearest, "entry", "left")
        .select(
            "entry",
            "size",
            F.coalesce("component", "entry").alias("component"),
            F.coalesce("component", "near", "entry").alias("group"),
            F.col("component").isNull().alias("alone"),
        )
    )
    weights = placed.groupBy("group").agg(block_weight().alias("weight"))
    return materialize(placed.join(weights, "group"))


def block_weight() -> Column:
    return F.sum(F.col("size").cast("long") + ENTRY_TOKENS)


def block_count(weight: str) -> Column:
    return F.ceil(F.col(weight) / BLOCK_TOKENS)


def entries_with_questions(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """``entry`` and ``group`` where the entry shares a rare token with another member of the group.

    Of two groups that share one, the entries of the lighter group ask.  Entries
    without links ask their own group too; linked ones have nothing to learn there.
    Texts that only have a common form, whose own words set them apart, ask nothing.
    """
    rows = materialize(rare_tokens(sets).join(placed.select("entry", "group", "weight", "alone"), "entry"))
    held = materialize(
        rows.groupBy("token", "group", "weight").agg(F.count("*").alias("holders"), F.max("rarest").alias("any_rarest"))
    )
    within = rows.where("alone").join(held.where("holders > 1 AND any_rarest"), ["token", "group"], "left_semi").select("entry", "group")

    several = held.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    others = held.join(several, "token").select(
        "token", F.col("group").alias("other"), F.col("weight").alias("other_weight"), "any_rarest"
    )
    across = (
        rows.join(others, "token")
        .where(F.struct("weight", "group") < F.struct("other_weight", "other"))
        .where("rarest OR any_rarest")
        .select("entry", F.col("other").alias("group"))
    )
    return across.union(within).distinct()


def asked_groups(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """The questions of entries to groups that the token matrix lets hold a similar member."""
    asks = materialize(entries_with_questions(placed, sets))
    members = placed.select("entry", "group").join(asks.select("group").distinct(), "group")
    matrix = token_matrix(members.join(sets.select("entry", "size", "bits"), "entry"))
    return (
        asks.join(sets.select("entry", "size", "bits"), "entry")
        .join(matrix, "group")
        .where(most_common_tokens() * (100 + SIMILAR_PERCENT) >= least_sizes() * SIMILAR_PERCENT)
        .select("entry", "group")
    )


def opened_links(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of components (``a``, ``b``) that have similar entries, found in the groups that entries ask."""
    asks = materialize(asked_groups(placed, sets))
    content = placed.select("entry", "component", "size").join(sets.select("entry", "tokens"), "entry")
    part = F.pmod(F.xxhash64("entry"), F.col("parts")).alias("part")
    packed = F.collect_list(F.struct("component", "tokens"))

    asked = placed.select("group", block_count("weight").alias("blocks")).distinct()
    askers = asks.join(placed.select("entry", "size"), "entry").groupBy("group").agg(block_weight().alias("asking"))
    sizes = materialize(askers.join(asked, "group").select("group", "blocks", block_count("asking").alias("parts")))
    asking = (
        asks.join(sizes, "group")
        .select("entry", "group", "blocks", part)
        .join(content, "entry")
        .groupBy("group", "part", "blocks")
        .agg(packed.alias("askers"))
        .select("group", "askers", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    )
    blocks = (
        placed.select("entry", "group")
        .join(sizes.select("group", F.col("blocks").alias("parts")), "group")
        .select("entry", "group", part)
        .join(content, "entry")
        .groupBy("group", F.col("part").alias("block"))
        .agg(packed.alias("members"))
    )

    def compare(batches):
        for batch in batches:
            found = [
                similar_components(*unpacked(askers), *unpacked(members))
                for askers, members in zip(batch.column("askers"), batch.column("members"))
            ]
            a, b = np.concatenate(found or [np.empty((0, 2), dtype=np.int64)]).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return asking.join(blocks, ["group", "block"]).select("askers", "members").mapInArrow(compare, "a long, b long").distinct()


def unpacked(entries: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
    """The components and the token sets of a block."""
    rows = entries.values
    return rows.field("component").to_numpy(), [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in rows.field("tokens")]


def similar_components(a: np.ndarray, a_sets: list[np.ndarray], b: np.ndarray, b_sets: list[np.ndarray]) -> np.ndarray:
    """Distinct pairs of different components, one from ``a`` and one from ``b``, with sets that are similar enough."""
    a_tokens, b_tokens = np.concatenate(a_sets), np.concatenate(b_sets)
    common = np.intersect1d(a_tokens, b_tokens)
    a_sizes, b_sizes = (np.array([len(x) for x in sets]) for sets in (a_sets, b_sets))
    overlap = np.zeros((len(a), len(b)))
    for at in range(0, len(common), MATRIX_BITS):
        columns = common[at : at + MATRIX_BITS]
        overlap += marked(a_tokens, a_sizes, columns) @ marked(b_tokens, b_sizes, columns).T
    union = a_sizes[:, None] + b_sizes[None, :] - overlap
    rows, columns = np.nonzero(similar(overlap, union) & (a[:, None] != b[None, :]))
    return np.unique(np.stack([a[rows], b[columns]], axis=1), axis=0)


def marked(tokens: np.ndarray, sizes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A row per set, with 1 in the ``columns`` (sorted tokens) that it has."""
    place = np.minimum(np.searchsorted(columns, tokens), len(columns) - 1)
    has = columns[place] == tokens
    out = np.zeros((len(sizes), len(columns)), dtype=np.float32)
    out[np.repeat(np.arange(len(sizes)), sizes)[has], place[has]] = 1
    return out


def central_entries(shared: DataFrame) -> DataFrame:
    """Per ``key`` the entry with most company over all of its keys.

    Copies with different edits may resemble their original more than each
    other.  The original keeps the keys that most of them have in common.
    """
    company = materialize(shared.groupBy("entry").agg(F.sum("n").alias("company")))
    return (
        shared.join(company, "entry")
        .groupBy("key")
        .agg(F.max(F.struct("company", "entry")).alias("most"))
        .select("key", F.col("most.entry").alias("centre"))
    )


def token_matrix(members: DataFrame) -> DataFrame:
    """Per ``group``: the union of its members' bits, and the size of its smallest member."""
    words = members.select("group", "size", F.posexplode("bits").alias("place", "word"))
    united = words.groupBy("group", "place").agg(F.bit_or("word").alias("word"), F.min("size").alias("smallest"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "word")))
    return united.groupBy("group").agg(
        F.min("smallest").alias("smallest"), F.transform(ordered, lambda x: x["word"]).alias("group_bits")
    )


def most_common_tokens() -> Column:
    """The most tokens that an entry can share with a member of a group.

    Each shared token has its bit in both rows.  Tokens of the entry that fall
    on one bit may all be shared, so those beyond the first count in full.
    """

    def count(words: Column) -> Column:
        return F.aggregate(words, F.lit(0), lambda total, word: total + F.bit_count(word))

    both = F.zip_with("bits", "group_bits", lambda a, b: a.bitwiseAND(b))
    return count(both) + F.col("size") - count(F.col("bits"))


def least_sizes() -> Column:
    """Tokens of the entry and of the smallest member that may be similar to it, together."""
    return F.col("size") + F.greatest(F.col("smallest"), F.col("size") * SIMILAR_PERCENT / 100)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document id reachable over links.

    Two documents are linked when their sets of distinct 5-word shingles have a
    Jaccard similarity of at least 0.75.  Documents without words (null texts
    too) have no shingles and stay alone, as do rows without an id, whose
    component is null.  Rows that share an id count as one document.
    """
    everything = materialize(described(docs))
    members = everything.where(F.col("entry").isNotNull() & F.col("doc_id").isNotNull())
    keyed = members.select(F.explode("keys").alias("key"), "entry")
    several = materialize(
        keyed.groupBy("key").agg(F.min("entry").alias("low"), F.max("entry").alias("high"), F.count("*").alias("n")).where("low < high")
    )
    shared = materialize(keyed.join(several.select("key", "n"), "key").distinct())
    centres = materialize(central_entries(shared))
    candidates = shared.select("entry").distinct()
    one_each = members.groupBy("entry").agg(F.min("doc_id").alias("doc_id")).join(candidates, "entry")
    texts = docs.select("doc_id", F.col("text")).join(materialize(one_each), "doc_id")
    sets = materialize(token_sets(texts).dropDuplicates(["entry"]))

    stars = materialize(
        shared.join(centres, "key")
        .where("entry != centre")
        .groupBy(F.col("centre").alias("a"), F.col("entry").alias("b"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_SHARED_KEYS)
    )
    links = materialize(verified(stars, sets))
    groups = connected_components(links)
    more = materialize(opened_links(placed_entries(sets, groups, stars), sets))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    labelled = members.join(groups, F.col("entry") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "entry").alias("group")
    )
    labelled = materialize(labelled)
    smallest = materialize(labelled.groupBy("group").agg(F.min("doc_id").alias("component_id")))
    components = labelled.join(smallest, "group").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return everything.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller id.  Rows without an id stay."""
    copies = near_duplicates(docs).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(documents(spark, tables_dir))
