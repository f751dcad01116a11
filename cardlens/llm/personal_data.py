"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (digit counts, the Luhn sum) find the regular forms.
People also write them loosely: "jo at mail dot org", "10[.]1[.]2[.]3", a phone
number without its country code.  Generous patterns propose such spans, and
boosted trees decide on each from its format and the words before it.  No text
with marked loose spans exists, so examples are made from the corpus: strict
finds rewritten loosely, and the same with their checks broken.

Everything runs as SQL expressions, the trained trees included.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.batches import documents

KINDS = ["email", "ip", "card", "phone"]

#: Strict patterns.  Possessive repeats and the look behind a run's start keep
#: them linear and free of recursion on long runs; they match the same spans.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generous patterns for loosely written forms.
LOOSE = {
    "email": r"(?i)(?<![\w.+-])[\w.+-]{1,64}+\s?(?:\(at\)|\[at\]|\bat\b)\s?[\w-]{1,63}+"
    r"(?:(?:\s?(?:\(dot\)|\[dot\]|\bdot\b)\s?|\.)[\w-]{2,63}+){1,4}",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\s\.\s?|\.\s)[0-9]{1,3}){3}(?![\w.])",
    "card": r"(?<![\w.,+-])[0-9]{4}(?:[./_]|\s?-\s?|\s{1,2})[0-9]{4,6}(?:(?:[./_]|\s?-\s?|\s{1,2})[0-9]{3,5}){1,3}(?![\w-])",
    # Two or three groups, or pairs of digits that are not part of a longer row of numbers.
    "phone": r"(?<![\w.,+(-])(?:(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-]{1,2}[0-9]{3,4}[\x20./-][0-9]{3,5}"
    r"|(?:\(0[0-9]{1,4}\)|0[0-9]{1,4})[\x20./-]{1,2}[0-9]{5,9}"
    r"|(?<![0-9][\x20./-])0[0-9]([\x20./-])[0-9]{2}(?:\1[0-9]{2}){3}(?![\x20./-][0-9]))(?![\w-])",
}
PART_UP_TO_255 = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words that announce personal data, looked for in the characters before a span.
ANNOUNCED = r"(?i)\b(?:e-?mail|mail|contact|write|ip|host|address|card|visa|credit|pay|phone|tel|call|fax|mobile)\b"
CONTEXT_CHARACTERS = 24

#: Every strict find holds one of these, which are quick to look for.
POSSIBLE = r"@[A-Za-z0-9-]|[0-9]\.[0-9]++\.[0-9]++\.[0-9]|\+[0-9]|(?:[0-9][\x20-]?){13}"
#: No loose span is longer, in characters.  Spans of a kind don't overlap and have 8 characters or
#: more, so no more than this many of all kinds start within a span.
LONGEST_SPAN = 64 + 6 + 63 + 4 * (7 + 63)
MOST_WITHIN = len(KINDS) * (LONGEST_SPAN // 8 + 1)
#: A text is read in blocks of this many characters, as finding a place in a long string takes a walk to it.
BLOCK_CHARACTERS = 1_000

#: Bound of the sample that the trees are fitted on (documents with strict finds), and their size.
TRAINING_DOCUMENTS = 20_000
TREES = 8
TREE_DEPTH = 3
#: A kind's threshold is the lowest score from which on this share of its held-out examples is right.
PRECISION = 0.98


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """At each place of an array, ``combine`` over the values up to it; ``combine`` must skip nulls.

    Each pass combines every value with the one 1, 2, 4, ... places before, so
    the work grows by little more than the array's length.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1.0)).cast("int"))
    return F.aggregate(
        passes, values, lambda done, k: F.transform(done, lambda x, i: combine(x, F.get(done, i - F.call_function("shiftleft", F.lit(1), k))))
    )


def found(text: Column, kind: str, pattern: str) -> Column:
    """All matches as structs of kind, start, end (exclusive, in characters), value and the words before."""
    parts = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(parts.alias("part"), matches.alias("value")), lambda x: x["value"].isNotNull())

    def placed(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda x: F.length(x["part"]) + F.length(x["value"]))
        ends = let(sizes, lambda n: running(n, lambda a, b: a + F.coalesce(b, F.lit(0))))
        return let(ends, lambda end: F.transform(pairs, lambda x, i: span(x, F.get(end, i))))

    def span(x: Column, end: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            (end - F.length(x["value"])).alias("start"),
            end.alias("end"),
            x["value"].alias("value"),
            F.right(x["part"], F.lit(CONTEXT_CHARACTERS)).alias("before"),
        )

    return let(pairs, placed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: Column | str, value: Column) -> Column:
    """The check of a kind: IP parts, digit counts, Luhn sum."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    n = F.length(digits(value))
    parts = F.regexp_replace(value, r"[^0-9]+", ".")
    return (
        F.when(kind == "ip", parts.rlike(rf"^{PART_UP_TO_255}(?:\.{PART_UP_TO_255}){{3}}$"))
        .when(kind == "card", F.when(n.between(13, 19), F.call_function("luhn_check", digits(value))).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(True)
    )


def strict_spans(text: Column) -> Column:
    """Valid matches of the strict patterns, by kind and start."""

    def valid(kind: str) -> Column:
        return F.filter(found(text, kind, STRICT[kind]), lambda s: passes(kind, s["value"]))

    return F.concat(*map(valid, KINDS))


def features(span: Column) -> Column:
    """Format and context of a span as numbers."""
    value = span["value"]
    kind = reduce(lambda c, i: c.when(span["kind"] == KINDS[i], i), range(1, len(KINDS)), F.when(F.lit(False), 0))
    numbers = [
        F.coalesce(kind, F.lit(0)),
        F.length(value),
        F.length(digits(value)),
        F.length(F.regexp_replace(value, r"[\w]", "")),
        F.length(F.regexp_extract(value, r"[0-9]+$", 0)),
        passes(span["kind"], value).cast("int"),
        value.rlike(r"^[\w.+-]*[0-9._+-]").cast("int"),
        span["before"].rlike(ANNOUNCED).cast("int"),
        span["before"].rlike(r"[\w=\"']$").cast("int"),
        value.rlike(r"[(\[]").cast("int"),
    ]
    return F.array(*[x.cast("double") for x in numbers])


def training_examples(docs: DataFrame) -> DataFrame:
    """``x`` (features), ``label`` and ``part`` (0 to 9) of spans made from strict finds.

    They come from a bounded sample of all documents that hold any.

    Label 1: the find in loose forms.  Label 0: such a form with its check
    broken, for numbers by exchanging digits, for addresses by ordinary words.
    """
    holders = docs.where(F.col("text").rlike(POSSIBLE)).where(F.size(strict_spans(F.col("text"))) > 0)
    chosen = holders.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    spans = texts.select(F.explode(strict_spans(F.col("text"))).alias("s")).select("s.*")
    value, number = F.col("value"), digits(F.col("value"))
    loose = (
        F.when(F.col("kind") == "email", F.regexp_replace(F.regexp_replace(value, "@", " at "), r"\.(?=\w+$)", " dot "))
        .when(F.col("kind") == "ip", F.regexp_replace(value, r"\.", "[.]"))
        .when(F.col("kind") == "card", F.regexp_replace(number, r"(\d{4})(?=\d)", "$1."))
        .otherwise(F.regexp_replace(F.right(number, F.lit(10)), r"^(\d{3})(\d{3})", "$1-$2-"))
    )
    broken = (
        F.when(F.col("kind") == "email", F.lit("look at the dot there"))
        .when(F.col("kind") == "ip", F.regexp_replace(loose, r"^\d+", "700"))
        .when(F.col("kind") == "card", F.regexp_replace(loose, r"\d$", ((F.right(number, F.lit(1)).cast("int") + 1) % 10).cast("string")))
        .otherwise(F.regexp_replace(loose, r"\d\d\d-", "-"))
    )
    national = F.concat(F.lit("0"), F.right(number, F.lit(9)))
    domain = F.regexp_extract(value, "@(.*)$", 1)
    word = F.element_at(F.array(*map(F.lit, ["us", "look", "available"])), (F.pmod(F.xxhash64("value"), F.lit(3)) + 1).cast("int"))

    def examples(label: float, *values: Column) -> Column:
        return F.array(*[F.struct(v.alias("value"), F.lit(label).alias("label")) for v in values])

    more = F.when(
        F.col("kind") == "email",
        F.concat(
            examples(1.0, *[F.regexp_replace(value, "@", at) for at in (" (at) ", "[at]", " at ")]),
            examples(0.0, F.concat(word, F.lit(" at "), domain)),
        ),
    ).when(
        F.col("kind") == "phone",
        F.concat(
            examples(
                1.0,
                F.regexp_replace(national, r"(\d\d)(?=\d)", "$1 "),
                F.regexp_replace(national, r"^(\d{3})", "$1 "),
                F.regexp_replace(national, r"^(\d{4})", "$1 "),
            ),
            examples(0.0, F.regexp_replace(F.left(national, F.lit(8)), r"^(\d{3})", "$1 ")),
        ),
    )
    both = F.explode(F.concat(examples(1.0, loose), examples(0.0, broken), F.coalesce(more, F.slice(examples(0.0, broken), 1, 0))))
    made = spans.select("kind", "before", F.pmod(F.xxhash64("value"), F.lit(10)).alias("part"), both.alias("made"))
    span = F.struct("kind", F.col("made.value").alias("value"), "before")
    return made.select(features(span).alias("x"), F.col("made.label").alias("label"), "part")


def tree_value(node, x: Column) -> Column:
    """A fitted regression tree as nested conditions on the feature array ``x``."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    low, high = tree_value(node.leftChild(), x), tree_value(node.rightChild(), x)
    return F.when(x[split.featureIndex()] <= split.threshold(), low).otherwise(high)


def calibrated(rows: list) -> float:
    """The lowest score from which on :data:`PRECISION` of the examples are right; ``rows`` count them by falling score."""
    threshold, right, total = float("inf"), 0.0, 0
    for row in rows:
        right, total = right + row["right"], total + row["n"]
        if right >= PRECISION * total:
            threshold = row["score"] - 1e-6
    return threshold


def fit_scorer(docs: DataFrame):
    """Functions from a feature array to a score column and to its kind's threshold; None without examples of both labels."""
    examples = training_examples(docs).persist()
    try:
        if examples.where("part > 1").select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=1, featuresCol="features").fit(
            examples.where("part > 1").withColumn("features", array_to_vector("x"))
        )
        parts = [(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]

        def score(x: Column) -> Column:
            return reduce(lambda a, b: a + b, [tree_value(root, x) * weight for root, weight in parts])

        held_out = examples.where("part <= 1").select(F.get("x", 0).alias("kind"), F.round(score(F.col("x")), 6).alias("score"), "label")
        by_score = held_out.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
        rows = sorted(by_score.collect(), key=lambda r: -r["score"])  # the trees have few leaves, so few different scores
        limits = {kind: calibrated([r for r in rows if r["kind"] == kind] or rows) for kind in range(len(KINDS))}

        def threshold(x: Column) -> Column:
            return reduce(lambda c, kind: c.when(x[0] == kind, limits[kind]), limits, F.when(F.lit(False), 0.0))

        return score, threshold
    finally:
        examples.unpersist()


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, in order of their start.

    Among all spans by start, one overlaps another of which the start is not
    larger if the furthest end so far lies beyond its own start, and a later one if
    the next start lies before its end.
    """
    def marked(of: Column, blocks: bool) -> Column:
        return F.transform(of, lambda s: F.struct(s["start"].alias("start"), F.lit(blocks).alias("blocks"), s["end"].alias("end"), s.alias("span")))

    def clear(every: Column) -> Column:
        ends = let(F.transform(every, lambda s: F.when(s["blocks"], s["end"])), lambda x: running(x, F.greatest))
        starts = F.reverse(F.transform(every, lambda s: F.when(s["blocks"], s["start"])))
        starts = F.reverse(let(starts, lambda x: running(x, F.least)))
        alone = lambda s, i, bounds: (
            ~s["blocks"]
            & (F.coalesce(F.get(bounds["ends"], i), F.lit(0)) <= s["start"])
            & (F.coalesce(F.get(bounds["starts"], i), s["end"]) >= s["end"])
        )
        bounds = F.struct(ends.alias("ends"), starts.alias("starts"))
        return let(bounds, lambda b: F.filter(every, lambda s, i: alone(s, i, b)))

    sorted_spans = F.array_sort(F.concat(marked(spans, False), marked(others, True)))
    return F.when(F.size(others) == 0, spans).otherwise(F.transform(let(sorted_spans, clear), lambda s: s["span"]))


def best_of_overlapping(scored: Column) -> Column:
    """Those of ``scored`` (``score``, ``span``) that overlap none with a higher score, in order of their start.

    Spans that overlap are near each other in that order, so each is compared with its neighbours only.
    """

    def better(o: Column, c: Column) -> Column:
        meet = (o["start"] < c["span"]["end"]) & (c["start"] < o["span"]["end"])
        return meet & (F.struct(o["score"], o["span"]) > F.struct(c["score"], c["span"]))

    def chosen(places: Column) -> Column:
        def near(i: Column) -> Column:
            return F.slice(places, F.greatest(i - MOST_WITHIN, F.lit(0)) + 1, F.lit(2 * MOST_WITHIN + 1))

        return F.filter(places, lambda c, i: ~F.exists(near(i), lambda o: better(o, c)))

    by_start = F.array_sort(
        F.transform(scored, lambda c: F.struct(c["span"]["start"].alias("start"), c["score"].alias("score"), c["span"].alias("span")))
    )
    spans = F.transform(let(by_start, chosen), lambda c: c["span"])
    return F.when(F.size(scored) < 2, F.transform(scored, lambda c: c["span"])).otherwise(spans)


def personal_spans(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``docs`` with a ``text`` column and two more, arrays of spans: ``strict``, and ``added`` by the trees.

    The trees learn from ``examples`` (``doc_id``, ``text``).  Added spans
    overlap neither strict ones nor each other.  A null text has no spans.  Without strict finds to learn from, nothing is added.  Other
    columns and repeated rows stay as they are.
    """
    scorer = fit_scorer(examples)
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.withColumn("strict", strict_spans(text))
    if scorer is None:
        return out.withColumn("added", F.slice("strict", 1, 0))
    score, threshold = scorer
    proposed = let(
        F.concat(*[found(text, kind, LOOSE[kind]) for kind in KINDS]),
        lambda spans: F.when(F.size(spans) == 0, spans).otherwise(apart(spans, F.col("strict"))),
    )
    scored = F.transform(
        F.transform(proposed, lambda c: F.struct(c.alias("span"), features(c).alias("x"))),
        lambda c: F.struct(score(c["x"]).alias("score"), c["span"].alias("span"), threshold(c["x"]).alias("least")),
    )
    accepted = F.filter(scored, lambda c: c["score"] >= c["least"])
    return out.withColumn("added", let(accepted, best_of_overlapping))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind and the list of spans of each text.

    ``base_sha256`` is the digest of the strict spans' list; ``spans`` lists
    all of them, by kind (e-mail, IP, card, phone) and start.
    """
    spans = personal_spans(docs.select("doc_id", "text"), docs)

    def of(kind: str, column: str) -> Column:
        return F.filter(column, lambda s: s["kind"] == kind)

    every = F.concat(*[F.array_sort(F.transform(F.concat(of(k, "strict"), of(k, "added")), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))) for k in KINDS])
    return spans.select(
        "doc_id",
        *[F.size(of(kind, "strict")).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of one or more ``spans`` replaced by its kind in brackets."""
    places = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK_CHARACTERS}}}"), F.lit(0))

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK_CHARACTERS).cast("int")
        last = F.floor(end / BLOCK_CHARACTERS).cast("int")
        part = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.when(start < end, F.substr(part, start - first * BLOCK_CHARACTERS + 1, end - start)).otherwise("")

    def pieces(x: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            done = F.coalesce(F.get(x["ends"], i - 1), F.lit(0))
            tag = F.when(s["start"] >= done, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
            return F.concat(between(x["blocks"], done, s["start"]), tag)

        rest = between(x["blocks"], F.element_at(x["ends"], -1), x["length"])
        return F.concat(F.array_join(F.transform(x["places"], piece), ""), rest)

    def read(places: Column) -> Column:
        ends = let(F.transform(places, lambda s: s["end"]), lambda x: running(x, F.greatest))
        return F.struct(places.alias("places"), ends.alias("ends"), blocks.alias("blocks"), F.length(text).alias("length"))

    return let(let(places, read), pieces)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, as ``[EMAIL]``.  Null texts stay null.

    Where strict spans of two kinds overlap, their union is replaced once, by the first one's kind.
    """
    spans = personal_spans(docs.select(F.struct(*docs.columns).alias("row"), "text"), docs)
    redacted = F.when(F.size("strict") + F.size("added") == 0, F.col("text")).otherwise(
        masked(F.col("text"), F.concat("strict", "added"))
    )
    return spans.select(*[redacted.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, to review before a corpus is released."""
    return find_personal_data(documents(spark, tables_dir))
