"""Token alignment against a plain version that walks both token lists."""

import hashlib
import itertools
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tandem.llm import alignment

TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "the mat, the cat", None, "", " ", "  two  spaces \n\n lines\t", "naïve café 日本語 ✓", "a\u2581b", "<s> <|endoftext|> </s>",
    "aaaaaaaaaaaaaaaaaaaaaaaaa bababababababab", "x" * 3000, " " * 3000 + "end", "\x00 odd \u00ad signs \ufeff", "12345678 1234 123", "password passwords wordpass",
]


@pytest.fixture(scope="module")
def pair():
    return alignment.default_tokenizers()


def plain(pair, rows):
    """Groups of each text from both token lists, and all figures by counting one by one."""
    first = Tokenizer.from_str(pair.byte_bpe)
    first.encode_special_tokens = True
    grouped = []
    for text in rows:
        groups, ids = [], ([], [])
        if text:
            whole = (" " + text).encode()
            ids = (first.encode(" " + text, add_special_tokens=False).ids, pair._second.encode(text))
            if any(b"".join(names[i] for i in side) != whole for names, side in zip((pair.first_bytes, pair.second_bytes), ids)):
                ids = ([], [])
        sides, at, done, now = (pair.first_bytes, pair.second_bytes), [0, 0], [0, 0], ([], [])
        while at[0] < len(ids[0]) or at[1] < len(ids[1]):
            side = 0 if done[0] <= done[1] and at[0] < len(ids[0]) else 1
            token = ids[side][at[side]]
            now[side].append(token)
            done[side] += len(sides[side][token])
            at[side] += 1
            if done[0] == done[1]:
                groups.append(now)
                now = ([], [])
        grouped.append(groups)
    links = [[p for a, b in groups for p in itertools.product(a, b)] for groups in grouped]
    held = Counter(p for of_text in links for p in set(of_text))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for groups, of_text in zip(grouped, links):
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(of_text),
            sum(held[p] == best[p[0]] for p in of_text), sum(held[p] for p in of_text), hashlib.sha256(listed.encode()).hexdigest() if listed else "",
        )


@pytest.mark.parametrize("common, listed", [(1 << 20, 4096), (40, 3)])  # few common pairs: most are joined
def test_equals_the_plain_version(spark, pair, monkeypatch, common, listed):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(alignment, "LISTED", listed)
    monkeypatch.setattr(alignment, "CHUNK", 500)
    rng = random.Random(3)
    made_up = ["".join(rng.choice(["th", "ing", " ", "an", "é", "0", "\n", "Qx", ", "]) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    rows = TEXTS + made_up
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(rows)], "doc_id long, text string, row long, pair string")
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align(docs, pair).collect()}
    assert found == dict(enumerate(plain(pair, rows)))


def test_fast_and_slow_encoders_agree(pair):
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(["ab", "aeiou thn", " \n\t", "xyzéü", "0123", "'strevdm", "日本語한글"])) for _ in range(rng.randint(1, 50)))
        assert pair._first.encode_ordinary(text) == pair._first_slow.encode(text, add_special_tokens=False).ids


def test_same_bytes_maps_to_whole_pieces(pair):
    for i, j in enumerate(pair.same_bytes):
        assert j < 0 or pair.first_bytes[i] == pair.second_bytes[j]
    assert pair._second.id_to_piece(int(pair.same_bytes[pair.first_bytes.index(b"e")])) == "e"


def test_repeated_rows_missing_ids_and_empty_tables(spark, pair):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    rows = alignment.align(docs, pair).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None"] and rows[0]["groups_sha256"]
    assert alignment.align(docs.limit(0), pair).count() == 0
