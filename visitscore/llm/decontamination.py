"""Benchmark decontamination with Wu-Manber search over words.

Test strings are windows of consecutive benchmark words. For every pair of
adjacent words a shift table holds how far the search may jump without missing a
window; pairs in no window allow the longest jump. Where the jump is zero, the
pair ends some window: a bucket of the windows with that ending is compared word
by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .text import texts_of, words

WINDOW = 10
PART_BYTES = 32 << 20  # benchmark text that one pass over the documents searches for


class WindowSearch:
    """Wu-Manber tables of windows that all have the same number of words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.longest), length - end)
            self.buckets[window[-self.block:]][window[0]].append((window, frozenset(items)))
        self.buckets = {pair: dict(firsts) for pair, firsts in self.buckets.items()}

    def find(self, tokens: list[bytes]) -> Iterator[tuple[int, frozenset[str]]]:
        """Start and items of every window that occurs in ``tokens``."""
        shift, longest, block, length = self.shift, self.longest, self.block, self.length
        end, n = length, len(tokens)
        while end <= n:
            pair = tuple(tokens[end - block:end])
            jump = shift.get(pair, longest)
            if jump:
                end += jump
                continue
            start = end - length
            for window, items in self.buckets[pair].get(tokens[start], ()):
                if tuple(tokens[start:end]) == window:
                    yield start, items
            end += 1


def build_searches(items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """Search tables for ``(item_id, text)``; items shorter than a window are one window."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        tokens = words(text)
        length = min(window, len(tokens))
        for start in range(len(tokens) - length + 1 if length else 0):
            by_length[length][tuple(tokens[start:start + length])].add(str(item))
    return [WindowSearch(windows, length) for length, windows in sorted(by_length.items())]


def search_text(text: str | None, searches: list[WindowSearch]) -> tuple[int, list[int], list[str]]:
    """Number of words, positions of hit words, and sorted ids of the items found."""
    tokens = words(text)
    hit: set[int] = set()
    found: set[str] = set()
    for search in searches:
        for start, items in search.find(tokens):
            hit.update(range(start, start + search.length))
            found |= items
    return len(tokens), sorted(hit), sorted(found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item: str = "item_id", window: int = WINDOW,
                       part_bytes: int = PART_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions) and ``items`` (ids, sorted as strings).

    A word is hit when it lies inside an occurrence of a window of any item. Missing
    and empty texts have no words and no hits; an item without words matches nothing;
    an empty benchmark finds nothing. Repeated items and rows are treated alike.
    Columns named like the new ones are replaced. A benchmark of up to ``part_bytes``
    is searched in one pass; a larger one is split into parts of at most that size,
    each of which takes another pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    # Twice as many hash classes as full parts keep each one below the limit.
    parts = 1 if parts == 1 else 2 * parts
    found = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"),
        "items": F.array().cast("array<string>")})
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        searches = spark.sparkContext.broadcast(
            [(r["item"], r["text"]) for r in chosen.toLocalIterator()])

        @F.pandas_udf("n_words long, hit_words array<int>, items array<string>")
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            tables = build_searches(searches.value, window)
            for texts in batches:
                yield pd.DataFrame([search_text(t, tables) for t in texts_of(texts)],
                                   columns=["n_words", "hit_words", "items"])

        found = (found.withColumn("_found", search(F.col(text)))
                 .withColumns({
                     "n_words": F.col("_found.n_words"),
                     "hit_words": F.array_sort(F.array_union("hit_words", "_found.hit_words")),
                     "items": F.array_sort(F.array_union("items", "_found.items"))})
                 .drop("_found"))
        if parts > 1:
            found = materialize(found, "contamination")
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words that repeat benchmark windows, and the items found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_contamination(docs, benchmark)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
