"""Token counts of texts under a word-end byte-pair vocabulary, without producing token ids.

The vocabulary file is the JSON of a byte-level BPE tokenizer whose words end
in a suffix. Each word is merged with a heap of adjacent pairs over a linked
list of symbols: the pair of lowest rank, leftmost on ties, merges first. The
count is the number of initial symbols less the number of merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_LIMIT = 2048
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")


def vocabulary(path: str) -> dict:
    """The parts of a tokenizer file that decide how many tokens a text has.

    Symbols are numbered; ``merges`` maps a pair ``left << 32 | right`` to
    ``rank << 32 | merged symbol``.
    """
    with open(path, encoding="utf-8") as fh:
        spec = json.load(fh)
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    suffix = spec["model"]["end_of_word_suffix"] or ""
    inside, last = byte_symbols(), [s + suffix for s in byte_symbols()]
    numbers = {s: i for i, s in enumerate(dict.fromkeys(inside + last))}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merged = numbers.setdefault(left + right, len(numbers))
        merges[numbers[left] << 32 | numbers[right]] = rank << 32 | merged
    return {"merges": merges, "words": split["pattern"]["Regex"], "inside": [numbers[s] for s in inside],
            "last": [numbers[s] for s in last], "special": [t["content"] for t in spec["added_tokens"]]}


def byte_symbols() -> list[str]:
    """One printable character per byte: itself where printable, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """Symbols left after all merges. Heap entries are ``rank << 32 | position of the left symbol``."""
    end = len(symbols)
    find, low = merges.get, (1 << 32) - 1
    heap = [m & ~low | i for i in range(end - 1) if (m := find(symbols[i] << 32 | symbols[i + 1])) is not None]
    if not heap:
        return end
    heapify(heap)
    after, before, count = list(range(1, end + 1)), list(range(-1, end - 1)), end
    while heap:
        top = heappop(heap)
        i = top & low
        j = after[i]
        if j >= end or symbols[i] < 0:
            continue
        m = find(symbols[i] << 32 | symbols[j])
        if m is None or m >> 32 != top >> 32:
            continue  # one of the two has merged since
        symbols[i], symbols[j] = m & low, -1
        after[i] = k = after[j]
        count -= 1
        if k < end:
            before[k] = i
            if (m := find(symbols[i] << 32 | symbols[k])) is not None:
                heappush(heap, m & ~low | i)
        h = before[i]
        if h >= 0 and (m := find(symbols[h] << 32 | symbols[i])) is not None:
            heappush(heap, m & ~low | h)
    return count


class Remembered(dict):
    """Tokens per piece of text by ``count``; remembers the first short pieces, up to a fixed number."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count

    def __missing__(self, piece: str) -> int:
        tokens = self.count(piece)
        if len(piece) <= CACHED_LENGTH and len(self) < CACHED_WORDS:
            self[piece] = tokens
        return tokens


class TokenCounter:
    def __init__(self, vocab: dict):
        self.merges, self.inside, self.last = vocab["merges"], vocab["inside"], vocab["last"]
        self.find_words = regex.compile(vocab["words"]).findall
        special = "|".join(map(regex.escape, sorted(vocab["special"], key=len, reverse=True)))
        self.special = regex.compile(special) if special else None
        self.words, self.runs = Remembered(self._word), Remembered(self._run)

    def _word(self, word: str) -> int:
        data = word.encode("utf-8")
        symbols = [self.inside[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        return merged_length(symbols, self.merges)

    def _run(self, run: str) -> int:
        return sum(map(self.words.__getitem__, self.find_words(run)))

    def __call__(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            # str.lower() alone would write a final sigma at the end of a word.
            part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            # Words never hold white space. str.split() also splits at four separators that are none here.
            runs = [part] if SEPARATORS.intersection(part) else part.split()
            total += sum(map(self.runs.__getitem__, runs))
        return total


def count_tokens(documents: DataFrame, vocabulary_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row ``(doc_id, n_bytes, n_tokens, over_limit)`` per document row.

    ``vocabulary_path`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names. The driver reads it and broadcasts its merges,
    whose size does not depend on the documents. A NULL text counts as empty,
    extra columns are ignored, and an empty table gives no rows.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocab = documents.sparkSession.sparkContext.broadcast(vocabulary(path))
    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TokenCounter(vocab.value)
        for batch in batches:
            texts = batch.column("text").cast(pa.string())
            tokens = np.fromiter((count(t.as_py() or "") for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = documents.select("doc_id", size, "text").mapInArrow(run, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
