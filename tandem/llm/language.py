"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
character n-grams says which value a text speaks for, and how clearly. A text
gets the language whose codeword costs the least loss over all bits, where bits
that tell the languages apart well weigh more. Errors of single classifiers are
corrected by the others, and a text with two nearly equal codewords is flagged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
NONE = "und"

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def ngram_buckets(text: str, sizes: tuple[int, ...] = (3,)) -> np.ndarray:
    """Hash buckets of all byte n-grams of the lower-cased words of a text, with one space around each word."""
    words = text.lower().encode("utf-8").translate(_LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    found = []
    for n in sizes:
        h = np.full(max(0, len(data) - n + 1), n, dtype=np.uint32)
        for i in range(n):
            h = (h ^ data[i : i + len(h)]) * np.uint32(0x01000193)
        found.append((h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1))
    return np.concatenate(found)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of +1 and -1 per language. Up to seven languages get all different splits, more a random selection."""
    if languages <= 7:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, dtype=np.float32).reshape(-1, languages).T
    bits = int(np.ceil(10 * np.log2(languages)))
    drawn = np.random.default_rng(seed).permuted(np.tile(np.where(np.arange(languages) % 2, 1, -1), (bits, 1)), axis=1)
    return drawn.T.astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits: log-odds of an n-gram for the bit being +1
    clarity: np.ndarray  # bits: mean log-odds that a text of the learned languages gives the right value

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, ambiguous)``; a text without letters has no language."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return NONE, 0.0, False
        margins = self.weights[ngram_buckets(text)].mean(axis=0) / self.clarity
        loss = (np.log1p(np.exp(-4 * self.code * margins)) * self.clarity / max(self.clarity.sum(), 1e-9)).sum(axis=1)
        chance = np.exp(-4 * (loss - loss.min()))
        chance /= chance.sum()
        order = np.argsort(-chance, kind="stable")
        close = len(order) > 1 and chance[order[0]] - chance[order[1]] < 0.02
        return self.languages[order[0]], float(chance[order[0]]), bool(close)


def train(docs: DataFrame, rows_per_language: int = 2000, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn from labelled documents: about ``rows_per_language`` of each language, picked by a hash of id and text.

    Rows with a null text or language teach nothing. The n-grams are counted on the
    executors; the driver gets one number per language and bucket.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("drawn"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))])
    sample = known.where(F.pmod("drawn", F.lit(1_000_003)) < part[F.col("lang")] * 1_000_003).drop("drawn")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + grams / max(1, grams.sum())  # long texts count like short ones
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = np.full((len(languages), BUCKETS), 1e-6)
    for r in sample.mapInPandas(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas().itertuples():
        counts[languages.index(r.lang), r.bucket] += r.n
    counts /= counts.sum(axis=1, keepdims=True)
    counts = counts + 0.02 / BUCKETS  # so that n-grams seen in no language say nothing
    code = codewords(len(languages))
    plus, minus = ((code == side).T.astype(float) for side in (1, -1))
    share = lambda side: side @ counts / np.maximum(side.sum(axis=1, keepdims=True), 1)
    weights = np.log(share(plus) / share(minus)).T if code.size else np.zeros((BUCKETS, 0))
    clarity = np.maximum(((counts @ weights) * code).mean(axis=0), 1e-6) if code.size else np.zeros(0)
    return LanguageModel(languages, code, weights.astype(np.float32), clarity.astype(np.float32))


def language_column(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct ``(lang_pred, score, ambiguous)`` for the whole text of each row of ``docs``.

    Null texts and texts without a letter get ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict(F.col(text_col))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row; see ``language_column``."""
    return docs.select(F.col(id_col).alias("doc_id"), language_column(docs, model, text_col).alias("p")).select("doc_id", "p.*")
