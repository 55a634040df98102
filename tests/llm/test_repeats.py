"""Removal of repeated passages against a table of all windows."""

import random
import re

from tandem.llm.repeats import remove_repeats


def plain_removal(docs, window):
    """Kept words and removed intervals by document, from every window in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def test_removal_equals_a_table_of_all_windows(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "é", "Ω", " ", *map(str, range(40))])
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 35, 60, 200)]
    docs = [(0, None), (1, ""), (2, "x " * 500), (3, "x\t" * 70 + "y"), (4, "ab " * 10_000)]
    for i in range(5, 120):
        words = []
        for _ in range(rng.randrange(6)):
            p = rng.choice(passages)
            cut = rng.randrange(len(p) // 2)
            words += rng.choice([p, p[cut:], p[:-cut] if cut else p, [word() for _ in range(30)]])
        docs.append((i, "  ".join(words)))
    docs.append((120, docs[60][1]))
    rows = [(i, t, "clash") for i, t in docs]
    found = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(7)).collect()}
    wanted = plain_removal(docs, 20)
    assert {i: (r["n_words"], r["n_removed"], r["kept_text"]) for i, r in found.items()} == wanted
    for r in found.values():
        assert sum(s["end"] - s["start"] for s in r["removed"]) == r["n_removed"]


def test_rows_without_an_id_stay_whole_and_empty_tables_work(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in remove_repeats(docs).collect()) == [("1", 0), ("2", 50), ("None", 0), ("None", 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
