"""Text quality by a factorisation machine.

A text is a sparse vector of hashed words, of bins of structure statistics (such as
the share of capitals or of repeated words) and of its length. The machine scores
it by one weight per feature and by all pairs of features, whose weights are inner
products of short vectors. The sum over all pairs comes from the square of the sum
and the sum of the squares, so it takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.words import word_hashes, word_spans

WORD_BUCKETS = 1 << 13
BINS = 16

_CLASS = np.zeros(256, dtype=np.uint8)  # 0: lower case and other letters
for _c in range(128):
    _CLASS[_c] = 1 if chr(_c).isupper() else 2 if chr(_c).isdigit() else 3 if chr(_c).isspace() else 0 if chr(_c).isalpha() else 4

#: Structure statistics: shares of capitals, digits, white space and signs, words that repeat, the most common word,
#: mean word length, words that end with a sign, and the length of the text.
STATISTICS = 9
FEATURES = WORD_BUCKETS + STATISTICS * BINS


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; a text without words has its statistics alone."""
    data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    starts, ends = word_spans(data)
    kinds = np.bincount(_CLASS[data], minlength=5) / max(1, len(data))
    hashes, counts = np.unique(word_hashes(data, starts, ends), return_counts=True)
    n = max(1, len(starts))
    signs = (_CLASS[data[ends - 1]] == 4).mean() if len(starts) else 0.0
    shares = np.array([
        *kinds[1:], 1 - len(hashes) / n, counts.max(initial=0) / n, min(1.0, (ends - starts).mean() / 16) if len(starts) else 0.0, signs,
        min(1.0, np.log1p(len(data)) / 16),
    ])
    bins = np.minimum((np.sqrt(shares) * BINS).astype(np.int64), BINS - 1) + np.arange(STATISTICS) * BINS
    buckets, sums = np.unique((hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64), return_inverse=True)
    weight = np.bincount(sums, weights=counts, minlength=len(buckets)) if len(buckets) else np.zeros(0)
    weight = weight / max(1e-9, np.sqrt((weight**2).sum()))
    return np.concatenate([WORD_BUCKETS + bins, buckets]), np.concatenate([np.full(STATISTICS, 1 / 3), weight])


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray  # features
    factors: np.ndarray  # features x rank

    def raw(self, ids: np.ndarray, values: np.ndarray) -> float:
        weighted = self.factors[ids] * values[:, None]
        pairs = 0.5 * ((weighted.sum(axis=0) ** 2).sum() - (weighted**2).sum())
        return float(self.bias + self.linear[ids] @ values + pairs)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(*text_features(text)), -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, passes: int = 12, rate: float = 0.1, seed: int = 3) -> FactorisationMachine:
    """Minimise the logistic loss with AdaGrad steps over small batches."""
    random = np.random.default_rng(seed)
    w, v, b = np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, rank)), 0.0
    gw, gv, gb = np.full(FEATURES, 1e-6), np.full((FEATURES, rank), 1e-6), 1e-6
    for _ in range(passes):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 32)):
            ids = np.concatenate([rows[i][0] for i in batch])
            x = np.concatenate([rows[i][1] for i in batch])
            lengths = [len(rows[i][0]) for i in batch]
            begins, row = np.cumsum([0, *lengths[:-1]]), np.repeat(np.arange(len(batch)), lengths)
            vx = v[ids] * x[:, None]
            sums = np.add.reduceat(vx, begins)
            out = b + np.add.reduceat(w[ids] * x, begins) + 0.5 * ((sums**2).sum(axis=1) - np.add.reduceat((vx**2).sum(axis=1), begins))
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[batch]) / len(batch)
            used, place = np.unique(ids, return_inverse=True)
            step = error[row] * x
            dw = np.bincount(place, weights=step) + 1e-5 * w[used]
            dv = np.column_stack([np.bincount(place, weights=step * (sums[row, k] - vx[:, k])) for k in range(rank)]) + 1e-5 * v[used]
            gw[used] += dw**2
            gv[used] += dv**2
            gb += error.sum() ** 2
            w[used] -= rate * dw / np.sqrt(gw[used])
            v[used] -= rate * dv / np.sqrt(gv[used])
            b -= rate * error.sum() / np.sqrt(gb)
    return FactorisationMachine(b, w.astype(np.float32), v.astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> FactorisationMachine:
    """Learn from about ``rows_per_label`` labelled documents of each label (0 and 1), picked by a hash of the id.

    The features of the sample are computed on the executors and fitted on the
    driver, which bounds what it receives. A label given twice counts once, and of
    documents with the same id the smallest text is read. Without labelled rows every
    text scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).distinct()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    part = F.when(F.col("label") == 1, min(1.0, rows_per_label / sizes.get(1, 1))).otherwise(min(1.0, rows_per_label / sizes.get(0, 1)))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003)

    @F.pandas_udf("ids binary, vals binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        pairs = [text_features(t) for t in texts]
        return pd.DataFrame({"ids": [a.astype(np.int32).tobytes() for a, _ in pairs], "vals": [x.astype(np.float32).tobytes() for _, x in pairs]})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # The sample is small whatever the number of labels, so the texts stay where they are.
    chosen = texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = chosen.select("doc_id", "label", features("text").alias("f")).select("doc_id", "label", "f.*").toPandas()
    if rows.empty:
        return FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32))
    rows = rows.sort_values(["doc_id", "label"])
    vectors = [(np.frombuffer(a, np.int32).astype(np.int64), np.frombuffer(x, np.float32).astype(float)) for a, x in zip(rows["ids"], rows["vals"])]
    return fit(vectors, rows["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``: how likely each row's whole text is of good quality; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score"))
