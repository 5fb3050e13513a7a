"""A quality classifier for whole texts: a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Each path from a root
to a node is a rule: a conjunction of bounds. A logistic model with a lasso
penalty weighs the rules and leaves out most of them. What remains is compiled
into one Spark column expression over the statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.llm.common import Steps, slices

#: What is measured in a text. Shares are of its bytes, or of its words.
STATISTICS = ["words", "word_length", "upper", "symbols", "punctuation", "bars", "digits", "letters", "lines", "distinct_words", "repeats", "short_words",
              "ends_lines", "symbol_words"]
#: The most labelled rows that a model is fitted on.
MAX_FIT_ROWS = 20_000

#: 1 for ASCII capitals, 2 symbols, 3 punctuation, 4 bars, 5 digits, 6 other letters, 7 line ends, 0 the rest.
KINDS = np.zeros(256, np.uint8)
for _kind, _of in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!#$%&*+/<=>@[\\]^_`{}~", b"\"'(),-.:;?", b"|", b"0123456789", bytes(range(97, 123)), b"\n"), 1):
    KINDS[list(_of)] = _kind
KINDS[128:] = 6


def measure(text: str | None) -> list[float]:
    """The `STATISTICS` of a text; all zero if it is null or empty."""
    data, words = np.frombuffer((text or "").encode(), np.uint8), (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, w = len(data), len(words)
    _, upper, symbols, punctuation, bars, digits, letters, lines = (np.bincount(KINDS[data], minlength=8) / n).tolist()
    return [float(w), n / w, upper, symbols, punctuation, bars, digits, letters, lines, len(set(words)) / w,
            sum(map(str.__eq__, words, words[1:])) / w, sum(len(x) < 4 for x in words) / w,
            text.count(".\n") / (text.count("\n") + 1), sum(not x[-1].isalnum() for x in words) / w]


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds a column for each of `STATISTICS`, in place of columns so named."""
    docs = docs.drop(*[c for c in STATISTICS if c != text])
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, *[T.StructField(f"_{s}", T.DoubleType()) for s in STATISTICS]])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([measure(t) for t in batch.column(at).to_pylist()], float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)], names=schema.names)

    return docs.mapInArrow(measured, schema)


@dataclass
class RuleModel:
    """Rules with their weights. A rule holds if each of its (statistic, above,
    bound) does: the statistic is above the bound, or not."""

    rules: list[tuple[tuple[int, bool, float], ...]]
    weights: list[float]
    bias: float

    def score(self) -> Column:
        """The probability of good quality, over the columns of `statistics`."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights):
            holds = F.lit(True)
            for i, above, bound in rule:
                x = F.col(f"_{STATISTICS[i]}")
                holds = holds & ((x > bound) if above else (x <= bound))
            total = total + F.when(holds, F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, tried: np.ndarray, depth: int, rule: tuple = ()) -> Iterator[tuple]:
    """The rules of a regression tree on `y`, whose splits use the statistics `tried`."""
    if rule:
        yield rule
    if not depth or len(y) < 40:
        return
    best = (1e-9 * len(y), 0, 0.0)
    for i in tried:
        order = np.argsort(x[:, i], kind="stable")
        v, left = x[order, i], np.cumsum(y[order])[:-1]
        n = np.arange(1, len(y))
        gain = left**2 / n + (left[-1] + y[order[-1]] - left) ** 2 / (len(y) - n) - y.sum() ** 2 / len(y)
        gain[(v[1:] <= v[:-1]) | (n < 10) | (n > len(y) - 10)] = -1
        if gain[k := int(gain.argmax())] > best[0]:
            best = (float(gain[k]), int(i), float(v[k] + v[k + 1]) / 2)
    if best[2] or best[0] > 1e-9 * len(y):
        above = x[:, best[1]] > best[2]
        for side in (False, True):
            yield from grow(x[above == side], y[above == side], tried, depth - 1, (*rule, (best[1], side, best[2])))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 1e-3, steps: int = 400) -> RuleModel:
    """Fits trees to what the trees before them leave unexplained, then the
    lasso logistic weights of their rules by accelerated proximal gradient."""
    # Without rules: the share of good ones, drawn towards a half.
    share = RuleModel([], [], float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    if not len(y) or y.min() == y.max():
        return share
    rng, found, margin = np.random.default_rng(7), {}, np.zeros(len(y))
    for _ in range(trees):
        tried = rng.choice(x.shape[1], 6, replace=False)
        some = rng.random(len(y)) < 0.7
        rest = y - 1 / (1 + np.exp(-margin))
        rules = list(grow(x[some], rest[some], tried, depth))
        found |= dict.fromkeys(rules)
        for rule in rules:
            if not any(r[:len(rule)] == rule and len(r) > len(rule) for r in rules) and (at := holds(x, rule)).any():
                margin[at] += 2 * rest[at].mean()
    rules = list(found)
    if not rules:  # too few labels, or texts that don't differ
        return share
    held = np.column_stack([holds(x, r) for r in rules]).astype(float)
    step = 4 / (np.linalg.norm(np.column_stack([held, np.ones(len(y))]), 2) ** 2 / len(y))
    w, b, at_w, at_b, t = np.zeros(len(rules)), 0.0, np.zeros(len(rules)), 0.0, 1.0
    for _ in range(steps):
        off = 1 / (1 + np.exp(-(held @ at_w + at_b))) - y
        new = at_w - step * (held.T @ off) / len(y)
        new, new_b = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0), at_b - step * off.mean()
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        at_w, at_b = new + (t - 1) / after * (new - w), new_b + (t - 1) / after * (new_b - b)
        w, b, t = new, new_b, after
    kept = np.flatnonzero(np.abs(w) > 1e-6)
    return RuleModel([rules[i] for i in kept], w[kept].tolist(), float(b))


def holds(x: np.ndarray, rule: tuple[tuple[int, bool, float], ...]) -> np.ndarray:
    return np.logical_and.reduce([(x[:, i] > bound) == above for i, above, bound in rule])


def held_out() -> Column:
    """Whether a document is kept from fitting: a fifth of them, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Every document with `held_out`, its `score` from 0 to 1 and `predicted`, 1
    from a score of 0.3 on. Columns so named, or named as a statistic, are replaced.

    The model learns from labelled rows of `labels` (doc_id, quality) that are
    not held out: all of them, or the `max_fit_rows` whose doc_id hashes lowest.
    Only the text counts. Null and empty texts have a score as well; without
    labels every score is one half."""
    docs = docs.drop("held_out", "score", "predicted")
    steps = Steps(docs.sparkSession)
    measured = steps.keep(statistics(docs.select("doc_id", "text")).drop("text").withColumn("held_out", held_out()), "text-statistics")
    marks = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = (measured.where("not held_out").join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows)
              .select("quality", *[f"_{s}" for s in STATISTICS]).toPandas().to_numpy(float).reshape(-1, 1 + len(STATISTICS)))
    model = fit(sample[:, 1:], (sample[:, 0] > 0).astype(float))
    return measured.select("doc_id", "held_out", model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet"))
