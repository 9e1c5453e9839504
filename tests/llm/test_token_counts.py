"""Token counts against the tokenizer library itself, on invented texts full of odd characters."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from pairpath.llm.token_counts import TokenCounter, count_tokens, vocabulary

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PARTS = [*"aAbBéÉΣσςİıẞß'sStTrReE  \t\n\r\x0b\x1c\x85​　́19٣½²_-—…😀中가ǅŉ\0﻿",
         "<|endoftext|>", "<|startoftext|>", "'re", "'LL", "interesting", "Words "]


def test_counts_match_the_library():
    rng = random.Random(2)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(5000)]
    texts += ["x" * 20_000, "ab" * 5000, "word " * 20_000]
    want = [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    count = TokenCounter(vocabulary(PATH))
    assert [count(t) for t in texts] == want


def test_table_with_null_text_and_extra_columns(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "É", 5), (3, "a b c", 5)],
                               "doc_id long, text string, n_tokens int")
    rows = [tuple(r) for r in count_tokens(df, limit=2).collect()]
    assert sorted(rows) == [(1, 0, 0, False), (2, 0, 0, False), (3, 2, 1, False), (3, 5, 3, True)]
    assert count_tokens(df.limit(0)).count() == 0
