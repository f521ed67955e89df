import os

import pytest
from pyspark.sql import functions as F

from visitscore.llm.token_counts import count_prefixes, longest_prefix, total_tokens

TEXTS = ["Hello  world, it's 2024!\n\tnew", "", None, " ", "ÀÉ é ́x y z\x1cq İ", "a" * 30000,
         "don't<|endoftext|>stop <|startoftext|> x", "日本語 текст 🎉🎉", "word " * 5000, "\r\n a\r\r"]


def test_every_prefix_equals_the_tokenizer(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    length = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "id int, text string, prefixes int")
    table = F.col("prefixes")
    rows = count_prefixes(docs, path).select(
        "id", "text", table, total_tokens(table).alias("n"), longest_prefix(table, 7).alias("fit")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = r["text"] or ""
        assert r["n"] == length(text)
        table = list(zip(r["prefixes"]["ends"], r["prefixes"]["tokens"]))
        assert table[-1] == (len(text), r["n"])
        for end, tokens in table[:40]:
            assert tokens == length(text[:end])
        assert r["fit"] == max([end for end, tokens in table if tokens <= 7], default=0)
    assert count_prefixes(docs.limit(0), path).count() == 0
