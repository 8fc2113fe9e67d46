"""Decide which documents to keep by labelling each line as content or boilerplate.

A linear-chain conditional random field scores every line by a few surface features
and every step by how the labels of neighbouring lines go together; Viterbi decoding
finds the best labelling of the whole text, and the share of words on content lines
decides. Plain counts (length, symbols, repetition) reject hopeless texts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table
from tripmart.llm.labelled_pages import labelled_pages

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# The field is fitted on a bounded sample: so many labelled documents, and of their
# texts so many runs of neighbouring lines, chosen by hash.
TRAINING_DOCUMENTS = 2000
TRAINING_RUNS = 6000
RUN_LINES = 40
# Pages labelled line by line weigh as much as this share of those runs. They alone show
# the field how content and boilerplate follow each other in one text.
PAGES_SHARE = 0.25

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
FEATURES = 14
CONTENT, BOILERPLATE = 1, 0

STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
         "n_repeat_words long, base_failed boolean, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs twice or more in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def line_features(line: str, seen_before: bool) -> int:
    """The features of a line that holds a word, one bit each."""
    words = line.split()
    n, symbols = len(words), sum(map(line.count, SYMBOLS))
    checks = (
        True, n <= 2, 3 <= n <= 7, n > 25, symbols > 0, 5 * symbols > n, symbols > n,
        line.rstrip()[-1:] in (".", "!", "?", ":", "。"), words[:1] != [] and words[0][0].isupper(),
        2 * len(set(words)) < n, seen_before, len(line) > 12 * n, len(line) < 4 * n,
        5 * sum(map(line.count, "0123456789")) > len(line))
    return sum(1 << k for k, on in enumerate(checks) if on)


def lines_of(text: str) -> tuple[list[int], list[int], int]:
    """Features and word counts of the lines that hold a word, and how many repeat an earlier line."""
    features, sizes, seen, repeats = [], [], set(), 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            features.append(line_features(line, line in seen))
            sizes.append(len(line.split()))
            repeats += line in seen
            seen.add(line)
    return features, sizes, repeats


class LineField:
    """A two-label linear-chain conditional random field over binary line features."""

    def __init__(self, weights: np.ndarray | None = None, steps: np.ndarray | None = None):
        self.weights = np.zeros((FEATURES, 2)) if weights is None else weights
        self.steps = np.zeros((2, 2)) if steps is None else steps
        self.scores: dict[int, tuple[float, float]] = {}

    def score(self, features: int) -> tuple[float, float]:
        if features not in self.scores:
            on = [k for k in range(FEATURES) if features >> k & 1]
            self.scores[features] = tuple(map(float, self.weights[on].sum(axis=0)))
        return self.scores[features]

    def decode(self, lines: list[int]) -> list[int]:
        """The best labelling (Viterbi); where both labels tie, a line counts as content."""
        if not lines:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        bad, good = self.score(lines[0])
        came = []
        for features in lines[1:]:
            e0, e1 = self.score(features)
            to_bad, to_good = good + s10 >= bad + s00, good + s11 >= bad + s01
            came.append((to_bad, to_good))
            bad, good = e0 + (good + s10 if to_bad else bad + s00), e1 + (good + s11 if to_good else bad + s01)
        labels = [int(good >= bad)]
        for step in reversed(came):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    @classmethod
    def fit(cls, runs: list[tuple[list[int], list[int]]], rounds: int = 200, penalty: float = 1e-3) -> "LineField":
        """Maximise the conditional likelihood of the runs' labels by gradient ascent.

        ``runs`` holds (features, labels) of up to RUN_LINES neighbouring lines.
        Without both labels among them every line counts as content.
        """
        if len({label for _, labels in runs for label in labels}) < 2:
            return cls()
        longest = max(len(lines) for lines, _ in runs)
        bits, labelled = np.zeros((2, len(runs), longest), dtype=np.int64)
        for k, (lines, labels) in enumerate(runs):
            bits[k, :len(lines)], labelled[k, :len(lines)] = lines, labels
        there = bits > 0  # the first feature is always on
        x = (bits[:, :, None] >> np.arange(FEATURES) & 1).astype(float)
        gold = np.eye(2)[labelled] * there[:, :, None]
        both = there[:, 1:] & there[:, :-1]
        gold_steps = np.einsum("nta,ntb->ab", gold[:, :-1] * both[:, :, None], gold[:, 1:])
        w, s, speed = np.zeros((FEATURES, 2)), np.zeros((2, 2)), [np.zeros((FEATURES, 2)), np.zeros((2, 2))]
        for _ in range(rounds):
            emit = x @ w
            ahead, back = np.zeros_like(emit), np.zeros_like(emit)
            ahead[:, 0] = emit[:, 0]
            for t in range(1, longest):
                ahead[:, t] = emit[:, t] + np.logaddexp(*(ahead[:, t - 1, a, None] + s[a] for a in (0, 1)))
                ahead[:, t] = np.where(there[:, t, None], ahead[:, t], ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                on = back[:, t + 1] + emit[:, t + 1]
                back[:, t] = np.where(there[:, t + 1, None], np.logaddexp(*(s[:, b] + on[:, b, None] for b in (0, 1))), 0)
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
            label = np.exp(ahead + back - total) * there[:, :, None]
            pair = np.exp(ahead[:, :-1, :, None] + s + (emit + back)[:, 1:, None, :] - total[..., None]) * both[..., None, None]
            up = [np.einsum("ntf,ntl->fl", x, gold - label) / there.sum() - penalty * w,
                  (gold_steps - pair.sum(axis=(0, 1))) / there.sum() - penalty * s]
            speed = [0.9 * v + g for v, g in zip(speed, up)]
            w, s = w + 0.5 * speed[0], s + 0.5 * speed[1]
        return cls(w, s)


def page_runs() -> list[tuple[list[int], list[int]]]:
    """Features and labels of the lines of every labelled page."""
    return [(lines_of(text)[0], labels) for text, labels in labelled_pages()]


def fit_line_field(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS,
                   runs: int = TRAINING_RUNS) -> LineField:
    """Fit the field on a bounded sample of documents labelled good (1) or bad (0), and on labelled pages.

    The lines of a good document count as content, those of a bad one as boilerplate.
    Without any labelled document the pages alone decide.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, quality, text in zip(batch["doc_id"], batch["quality"], batch["text"]):
                lines = lines_of(text)[0]
                rows += [(doc_id, k, lines[k:k + RUN_LINES], quality) for k in range(0, len(lines), RUN_LINES)]
            yield pd.DataFrame(rows, columns=["doc_id", "at", "lines", "quality"])

    sample = (docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "quality", "text")
              .mapInPandas(cut, "doc_id long, at long, lines array<int>, quality int")
              .orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at", "quality", "lines").limit(runs))
    whole = [(r["lines"], [r["quality"]] * len(r["lines"])) for r in sample.collect()]
    pages = page_runs()
    return LineField.fit(whole + pages * max(1, round(PAGES_SHARE * len(whole) / len(pages))))


def text_quality(text: Column | str, field: LineField) -> Column:
    """Counts and verdict of a text column, as one struct (see STATS).

    A null, empty or blank text has zero counts and fails. Texts are judged whole.
    """
    weights, steps = field.weights, field.steps

    @F.pandas_udf(STATS)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LineField(weights, steps)
        for texts in batches:
            rows = []
            for t in texts:
                t = t or ""
                words = t.encode("utf-8", "surrogatepass").split()
                lines, sizes, repeats = lines_of(t)
                again = repeated_words(words)
                failed = len(words) < MIN_WORDS or 100 * again > MAX_REPEAT_PERCENT * len(words)
                content = sum(n for n, label in zip(sizes, model.decode(lines)) if label == CONTENT)
                rows.append((len(words), len(t) - sum(map(t.count, SPACES)), sum(map(t.count, SYMBOLS)), repeats,
                             again, failed, not failed and content >= MIN_CONTENT_SHARE * sum(sizes)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in STATS.split(", ")])

    return judge(text)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and keep-or-drop verdict for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    field = fit_line_field(docs, read_table(spark, source_dir, "labels"))
    return docs.select("doc_id", text_quality("text", field).alias("q")).select("doc_id", "q.*")


def good_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    return docs.where(text_quality("text", field)["kept"])
