"""Removal of passages that repeat across or within documents.

A window is ``window`` consecutive words of one document. A word goes when a
window over it has a word sequence that also starts earlier, in a document with
a smaller id or at an earlier word of the same one. So the first copy of each
passage stays whole.

All windows get Rabin-Karp hashes and Spark finds the repeated ones, but a row
for each window would be several times the text. Windows travel in stretches
instead. The anchor of a window is its run of ``ANCHOR_WORDS`` words with the
smallest hash; neighbouring windows share anchors, and equal windows have equal
ones. A stretch is all consecutive windows with one anchor, hashed as a whole.

* A stretch that also occurs earlier goes at once with all its windows.
* First occurrences of stretches whose anchor also has other stretches may still
  share single windows with them, as at the edges of a copied passage. These few
  are compared window by window.
* All other windows occur once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.llm.words import mix, range_hashes, word_hashes, word_spans
from tandem.storage import stored

ANCHOR_WORDS = 6


def _word_hashes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    return word_hashes(data, *word_spans(data))


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` words, from their word hashes."""
    starts = np.arange(max(0, len(words) - length + 1))
    return mix(range_hashes(words, starts, starts + length))


def text_stretches(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of a text: anchor hash, hash of all words, first window and number of windows."""
    words = _word_hashes(text)
    if len(words) < window:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2
    runs = _run_hashes(words, ANCHOR_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR_WORDS + 1)
    at = inside.argmin(axis=1) + np.arange(len(inside))  # the leftmost smallest run
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    return runs[at[first]], mix(range_hashes(words, first, first + count + window - 1)), first, count


def text_windows(text: str | None, window: int, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the windows in the given stretches, and two independent hashes of each."""
    words = _word_hashes(text)
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return at, _run_hashes(words, window)[at], _run_hashes(mix(words + np.uint64(1)), window)[at]


def _covered(n_words: int, window: int, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which of ``n_words`` words lie under one of ``count`` windows that start from ``first`` on."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + count + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _settle_within(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark the rows of a batch whose ``(key, rest)`` also occurs earlier in the batch.

    They are settled, so they get keys of their own: however common a passage is,
    few of its rows have to meet in one task.
    """
    rows = rows.sort_values(["key", "rest", "doc_id", "first"])
    repeat = rows.duplicated(["key", "rest"]).to_numpy()
    own = mix(rows["doc_id"].to_numpy().view(np.uint64) ^ mix(rows["first"].to_numpy().astype(np.uint64))).view(np.int64)
    return rows.assign(repeat=repeat, key=np.where(repeat, own, rows["key"].to_numpy()))


_ROWS = "key long, rest long, doc_id long, first int, count int, repeat boolean"


def _rows(doc_id: int, key: np.ndarray, rest: np.ndarray, first: np.ndarray, count: np.ndarray | int) -> dict:
    return {"key": key.view(np.int64), "rest": rest.view(np.int64), "doc_id": np.full(len(key), doc_id), "first": first,
            "count": np.broadcast_to(count, len(key))}


def _table(parts: list[dict]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate([p[c] for p in parts]) for c in parts[0]})


def _marked(rows: DataFrame) -> DataFrame:
    """Make ``repeat`` say whether the same ``(key, rest)`` also occurs earlier anywhere, and add ``varied``.

    ``varied`` rows share their key with others that have another ``rest``.
    """
    alike = Window.partitionBy("key", "repeat", "rest").orderBy("doc_id", "first")
    same_key = Window.partitionBy("key", "repeat")
    return (
        rows.repartition("key")
        .withColumn("rank", F.row_number().over(alike))
        .withColumn("varied", F.min("rest").over(same_key) != F.max("rest").over(same_key))
        .withColumn("repeat", F.col("repeat") | (F.col("rank") > 1))
    )


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, first, count)``: runs of windows of ``texts (doc_id, text)`` that also occur earlier."""

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_rows(doc, *text_stretches(text, window)) for doc, text in zip(batch["doc_id"], batch["text"])]
            if parts:
                yield _settle_within(_table(parts))

    def single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                first, count = (np.array([r[k] for r in runs], dtype=np.int64) for k in ("first", "count"))
                at, key, rest = text_windows(text, window, first, count)
                parts.append(_rows(doc, key, rest, at, 1))
            if parts:
                yield _settle_within(_table(parts))

    marked = _marked(texts.mapInPandas(stretches, _ROWS))
    whole = stored(marked.where("repeat OR varied").select("doc_id", "first", "count", "repeat"), "stretches")
    edges = whole.where("NOT repeat").groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    single = _marked(texts.join(edges, "doc_id").select("doc_id", "text", "runs").mapInPandas(single_windows, _ROWS))
    return whole.where("repeat").unionByName(single.where("repeat"), allowMissingColumns=True).select("doc_id", "first", "count")


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, removed, kept_text)`` for every row of ``docs``.

    ``removed`` lists the maximal removal intervals as ``(start, end)`` word
    numbers, end exclusive; ``kept_text`` joins the other words by one space. A
    null text has no words. "Earlier" needs unique ids: rows that share an id
    count as one place, and rows without an id are returned whole. An empty table
    gives an empty result.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window must have at least {ANCHOR_WORDS} words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    @F.pandas_udf("n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string")
    def keep(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, repeats):
            words = (text or "").encode("utf-8").split()
            gone = np.zeros(len(words), dtype=bool)
            if runs is not None and len(runs):
                first, count = (np.array([r[k] for r in runs], dtype=np.int64) for k in ("first", "count"))
                gone = _covered(len(words), window, first, count)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            removed = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
            rows.append((len(gone), int(gone.sum()), removed, b" ".join(words).decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "removed", "kept_text"])

    known = texts.where("doc_id IS NOT NULL")
    repeats = repeated_windows(known, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    return (
        known.join(repeats, "doc_id", "left").select("doc_id", "text", "runs")
        .unionByName(texts.where("doc_id IS NULL").withColumn("runs", F.lit(None).cast(repeats.schema["runs"].dataType)))
        .select("doc_id", keep("text", "runs").alias("kept"))
        .select("doc_id", "kept.*")
    )
