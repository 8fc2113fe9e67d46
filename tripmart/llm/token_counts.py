"""Token counts by byte-pair merging, without producing any token.

A word's count is its number of bytes minus the merges that apply to it. Merging
keeps the symbols in a doubly linked list and the adjacent pairs in a heap, so the
pair of lowest rank is popped next and a word of n bytes costs O(n log n).
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Distinct words remembered per Python worker; a full memory is emptied, which only costs time.
REMEMBERED_WORDS = 400_000

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# str.split() also splits at these four control characters, which are not white space to the vocabulary.
SEPARATORS = regex.compile("[\x1c-\x1f]")
CHUNK = regex.compile(f"[^{SPACE}]+")
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from 256 on."""
    own = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def merges_in(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding makes in ``symbols``: always the adjacent
    pair of lowest rank, the leftmost one where ranks tie."""
    last = len(symbols) - 1
    before, after = list(range(-1, last)), list(range(1, last + 2))
    heap: list[tuple[int, int, str, str]] = []

    def offer(i: int) -> None:
        j = after[i]
        if j <= last and (rank := ranks.get((symbols[i], symbols[j]))) is not None:
            heapq.heappush(heap, (rank, i, symbols[i], symbols[j]))

    for i in range(last):
        offer(i)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j > last or symbols[j] != right:
            continue  # one of the two was merged with another neighbour meanwhile
        symbols[i], symbols[j] = left + right, ""
        after[i] = after[j]
        if after[i] <= last:
            before[after[i]] = i
        merges += 1
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return merges


class WordCounts(dict):
    """Tokens of each piece of text between white space, counted when first met."""

    def __init__(self, vocabulary_path: str):
        super().__init__()
        with open(vocabulary_path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): rank
                      for rank, m in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        specials = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(specials)) if specials else None

    def __missing__(self, chunk: str) -> int:
        found = len(self.specials.findall(chunk)) if self.specials else 0
        plain = self.specials.split(chunk) if found else [chunk]
        # Characters are lower-cased one by one: a capital sigma never becomes a final one.
        lowered = (unicodedata.normalize("NFC", p).replace("\u03a3", "\u03c3").lower() for p in plain)
        count = found + sum(self.count_word(w) for p in lowered for w in WORD.findall(p))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[chunk] = count
        return count

    def count_word(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode("utf-8")]
        symbols[-1] += self.word_end
        return len(symbols) - merges_in(list(symbols), self.ranks)

    def count_text(self, text: str) -> int:
        chunks = CHUNK.findall(text) if SEPARATORS.search(text) else text.split()
        return sum(map(self.__getitem__, chunks))


def token_count(text: Column | str, vocabulary_path: str) -> Column:
    """Tokens of a text column under a lower-casing byte-level vocabulary with word ends.

    Special-token strings inside a text count as one token each. A null or empty
    text has none. The whole text is counted, whatever its length. The vocabulary
    file must lie at the same path on every executor.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordCounts(vocabulary_path)
        for texts in batches:
            yield pd.Series([0 if t is None else words.count_text(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_path: str, context: int = CONTEXT_TOKENS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens and whether it exceeds the context.

    Repeated rows give repeated results; an empty table gives an empty one.
    """
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to plan budgets and find texts beyond the context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, source_dir, "documents"), os.path.join(folder, VOCABULARY))
