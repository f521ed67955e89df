"""Personal data by candidate spans and boosted trees, in DataFrame functions alone.

Strict patterns with checks find the certain spans. Looser patterns propose more,
overlapping ones: a card number glued to a phone number fails every strict check, yet
its own digits are still there, and "name (at) host.org" is an address too. Checksums,
counts of digits and words before a span tell which proposals are likely personal.
Boosted trees learn that from a sample of each kind's proposals, by format and context,
and score all proposals. The thresholds on that score rest on the proposals of all
documents, so that a rare kind gets one as well. The trees run as plain column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

# Possessive groups never backtrack, and the look-behind keeps a search from starting
# again inside a run that has failed as a whole; neither changes what is found.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![^\s<(])[^\s@<>()\[\]]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@<>()\[\]]{1,64}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}(?![0-9])",
    "phone": r"\+?(?<![0-9])[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
MARKS = {"email": "@|[(\\[]at[)\\]]", "ip": "[0-9]\\.[0-9]", "card": "[0-9]", "phone": "[0-9]"}
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
SAMPLE_PROPOSALS = 5000  # expected number for each kind that the trees are fitted on
PRECISION = 0.9  # share of likely personal spans above a threshold
NAMED = r"(?i)(phone|tel|call|fax|mobile|cell)\W*$"
VERSION = r"(?i)(version|release|v|section)\W*$"


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in characters, end exclusive."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"),
                        F.right(piece["gap"], F.lit(16)).alias("before"))
        return F.when(piece["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(pieces, start, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_certain(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern of ``kind`` also passes its check."""
    digits = _digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, "\\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def certain_spans(text: Column, kind: str) -> Column:
    """Strict matches of one kind that pass its check."""
    found = F.filter(spans_of(text, STRICT[kind]), lambda span: is_certain(kind, span["value"]))
    return F.when(text.rlike(MARKS[kind]), found).otherwise(F.array().cast(SPANS))


def proposals(text: Column, kind: str) -> Column:
    """Loose matches of one kind; those of different kinds may overlap."""
    return F.when(text.rlike(MARKS[kind]), spans_of(text, LOOSE[kind])).otherwise(F.array().cast(SPANS))


def is_likely(kind: str, span: Column) -> Column:
    """Whether a proposal is probably personal data, even if it breaks the strict pattern."""
    value, before = span["value"], span["before"]
    if kind == "email":
        return F.regexp_replace(value, r"\x20?[(\[]at[)\]]\x20?", "@").rlike(
            r"^[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}[.,;:!?]?$")
    if kind == "phone":
        # An international number, or one that a word before it calls a phone number.
        return F.length(_digits(value)).between(7, 15) & (value.startswith("+") | before.rlike(NAMED))
    if kind == "ip":
        return is_certain(kind, value) & ~before.rlike(VERSION)
    return is_certain(kind, value)


def features(kind: str, span: Column) -> Column:
    """Format of a proposal and the text before it, as numbers."""
    value, before = span["value"], span["before"]
    digits = _digits(value)
    numbers = [
        F.lit(list(LOOSE).index(kind)), F.length(value), F.length(digits),
        F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")), F.size(F.split(value, "[^0-9]++")),
        F.ascii(digits), F.ascii(value),
        F.when(F.contains(value, F.lit(".")), 1).otherwise(0),
        F.when(before.rlike(r"(?i)(phone|tel|call|fax|mobile|card|visa|mail|contact|address|ip)\W*$"), 1).otherwise(0),
        F.when(before.rlike(r"[0-9][\x20.-]?$"), 1).otherwise(0), F.when(before.rlike(r"\w$"), 1).otherwise(0)]
    return F.array(*[n.cast("double") for n in numbers])


def _tree(node, inputs: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(inputs[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), inputs)
                  ).otherwise(_tree(node.rightChild(), inputs))


class SpanScorer:
    """Boosted trees and one threshold per kind, as column expressions."""

    def __init__(self, trees: list[tuple[float, object]], thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, inputs: Column) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(w) * _tree(root, inputs) for w, root in self.trees])

    def select(self, kind: str, spans: Column) -> Column:
        """The proposals whose score reaches the threshold of their kind."""
        if kind not in self.thresholds:
            return F.array().cast(SPANS)
        scored = F.transform(spans, lambda s: F.struct(s.alias("span"), features(kind, s).alias("inputs")))
        kept = F.filter(scored, lambda s: self.score(s["inputs"]) >= self.thresholds[kind])
        return F.transform(kept, lambda s: s["span"])


def fit_scorer(docs: DataFrame, text: str = "text", sample_proposals: int = SAMPLE_PROPOSALS,
               precision: float = PRECISION) -> SpanScorer:
    """Fit trees on about ``sample_proposals`` proposals of each kind, and thresholds on all.

    A threshold is the lowest score above which ``precision`` of a kind's proposals are
    likely personal. Where the proposals are all of one sort, nothing can be learned and
    none is selected.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def described(kind: str) -> Column:
        return F.transform(proposals(body, kind), lambda s: F.struct(
            F.lit(kind).alias("kind"), features(kind, s).alias("inputs"), is_likely(kind, s).cast("double").alias("label"),
            F.xxhash64(s["value"], s["before"], s["start"]).alias("draw")))

    rows = materialize(docs.select(F.explode(F.concat(*map(described, LOOSE))).alias("s")).select("s.*"), "proposals")
    sizes = {r.kind: r["count"] for r in rows.groupBy("kind").count().collect()}
    share = reduce(lambda rest, kind: F.when(F.col("kind") == kind, sample_proposals / sizes[kind]).otherwise(rest),
                   sizes, F.lit(0.0))
    drawn = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30) < share
    train = rows.where(drawn).withColumn("features", array_to_vector("inputs"))
    if train.select("label").distinct().count() < 2:
        return SpanScorer([], {})
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=3).fit(train)
    trees = [(float(w), t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]
    scorer = SpanScorer(trees, {})
    # The trees have few leaves, so there are few different scores.
    down = Window.partitionBy("kind").orderBy(F.col("score").desc())
    thresholds = (rows.select("kind", "label", scorer.score(F.col("inputs")).alias("score"))
                  .groupBy("kind", "score").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n"))
                  .withColumn("share", F.sum("good").over(down) / F.sum("n").over(down))
                  .where(F.col("share") >= precision).groupBy("kind").agg(F.min("score").alias("score")))
    return SpanScorer(trees, {r["kind"]: r["score"] for r in thresholds.collect()})


def find_personal_data(docs: DataFrame, scorer: SpanScorer, text: str = "text") -> DataFrame:
    """Add ``certain`` and ``personal``: a struct with an array of spans for each kind.

    ``personal`` holds the certain spans and the selected proposals, without repeats;
    its spans may overlap. A missing or empty text has no spans. Every row is
    returned. Columns named like the new ones are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    place = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    found = docs.withColumn("certain", F.struct(*[place(certain_spans(body, k)).alias(k) for k in STRICT]))
    return found.withColumn("personal", F.struct(*[
        F.array_sort(F.array_union(F.col("certain")[k], place(scorer.select(k, proposals(body, k))))).alias(k)
        for k in STRICT]))


def redact(text: Column, personal: Column, mask: str = "[private]") -> Column:
    """The text with every span, or stretch of overlapping spans, replaced by ``mask``."""
    def cut(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] > done["at"], F.concat(
            F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask)))
        first = F.when((span["start"] == 0) & (done["at"] == 0), F.lit(mask)).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], F.coalesce(gap, first)).alias("out"))

    spans = F.array_sort(F.concat(*[personal[k] for k in STRICT]))
    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many certain spans of each kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_scorer(docs))

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def listed(column: str) -> Column:
        return F.array_join(F.concat(*[named(k, F.col(column)[k]) for k in STRICT]), ",")

    return found.select("doc_id", *[F.size(F.col("certain")[k]).cast("long").alias(f"n_{k}") for k in STRICT],
                        F.sha2(listed("certain"), 256).alias("base_sha256"), listed("personal").alias("spans"))
