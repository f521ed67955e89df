"""Exact token counts of every prefix of a text.

The tokenizer never joins characters across white space, so the count of a prefix
that ends at a white-space run is the count of the prefix one piece shorter plus
the tokens of its last piece. That recurrence fills a table per document in one
pass. The table answers how many tokens a prefix has, and which prefix still fits
a budget, without encoding anything again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import texts_of

TOKEN_LIMIT = 2048
KNOWN_PIECES = 400_000  # pieces whose counts a task remembers at a time
_TO_SPACE = str.maketrans("\t\n\r", "   ")


class PieceCounter:
    """Token counts of pieces between blanks, remembered up to a fixed number."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}

    def prefixes(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ends (in characters) and token counts of all prefixes that end with a piece."""
        pieces = (text or "").translate(_TO_SPACE).split(" ")
        new = list({p for p in pieces if p not in self.known})
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known = {"": 0}
            new = list(set(pieces) - {""})
        for piece, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = len(encoded)
        n = len(pieces)
        counts = np.fromiter(map(self.known.__getitem__, pieces), np.int32, n).cumsum(dtype=np.int32)
        lengths = np.fromiter(map(len, pieces), np.int32, n)
        return (lengths + 1).cumsum(dtype=np.int32) - 1, counts


def count_prefixes(docs: DataFrame, tokenizer_path: str, text: str = "text",
                   prefixes: str = "prefixes") -> DataFrame:
    """Add a struct of two arrays: ``ends`` of prefixes in characters, and their ``tokens``.

    ``tokenizer_path`` names a tokenizer file that this process can read and whose
    tokens never span white space. Counts leave out begin and end tokens. The last
    entry stands for the whole text; a missing or empty text has the one entry
    (0, 0). A column named like the new one is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("ends array<int>, tokens array<int>")
    def table(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(tokenizer.value)
        for texts in batches:
            yield pd.DataFrame([counter.prefixes(t) for t in texts_of(texts)],
                               columns=["ends", "tokens"])

    return docs.withColumn(prefixes, table(F.col(text)))


def total_tokens(prefixes: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefixes["tokens"], -1).cast("long")


def longest_prefix(prefixes: Column, budget: int) -> Column:
    """Characters of the longest counted prefix with at most ``budget`` tokens."""
    fitting = F.size(F.filter(prefixes["tokens"], lambda n: n <= budget))
    return F.when(fitting > 0, F.element_at(prefixes["ends"], F.greatest(fitting, F.lit(1)))).otherwise(0)


def document_token_counts(spark: SparkSession, sf_dir: str,
                          tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, whether it is over the limit, and what fits."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    table = F.col("prefixes")
    return count_prefixes(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens(table).alias("n_tokens"), (total_tokens(table) > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix(table, TOKEN_LIMIT).alias("fitting_chars"))
