"""Readers, writers, sampling, ranking, incremental merges and streaming jobs on small built inputs."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tandem.operators import similarity as sim
from tandem.sources import readers
from tandem.sources.writers import rule_lines, write_rules, write_top_itemsets
from tandem.storage import scratch_folder
from tandem.streaming import incremental as inc


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_transactions_with_quarantine(spark):
    root = scratch_folder(spark, "test_csv")
    os.makedirs(_local(root), exist_ok=True)
    lines = [
        "2020-01-01,,p1,e1,10,Flu",
        "2020-01-02,,p1,e2,2,Cold",
        "2020-01-02,,p2,e3,10,Flu",
        "2020-01-03,,p2,e3,10,Flu",  # a repeated record is kept as read
        "2020-01-04,,p3,e4",  # a short line
        '2020-01-04,,p4,e4,"1""0",',  # an empty last field does no harm
        "2020-01-05,,,e5,30,Gout",  # no patient
    ]
    with open(f"{_local(root)}/in.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    tx = readers.read_transactions(spark, f"{root}/in.csv", fmt="csv", quarantine_path=f"{root}/bad")
    assert sorted(tuple(r) for r in tx.collect()) == [("p1", "10"), ("p1", "2"), ("p2", "10"), ("p2", "10"), ("p4", '1"0')]
    bad = sorted(r.value for r in spark.read.text(f"{root}/bad").collect())
    assert len(bad) == 2 and any("p3" in b for b in bad)


def test_json_documents_with_quarantine(spark):
    root = scratch_folder(spark, "test_json")
    os.makedirs(_local(root), exist_ok=True)
    lines = [
        '{"tweet_id": 1, "text": "hello world again", "lang": "en"}',
        "{'tweet_id': 2, 'text': 'single quotes are read'}",
        '{"tweet_id": 3, "text": None}',  # a Python literal, not JSON
        "not a record at all",
        '{"tweet_id": 4}',
        '{"tweet_id": "5", "text": "quoted id"}',
        '{"tweet_id": "five", "text": "no number"}',
    ]
    with open(f"{_local(root)}/in.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    docs = readers.read_documents(spark, f"{root}/in.json", fmt="json", quarantine_path=f"{root}/bad")
    assert sorted(tuple(r) for r in docs.collect()) == [(1, "hello world again"), (2, "single quotes are read"), (4, None), (5, "quoted id")]
    assert spark.read.text(f"{root}/bad").count() == 3


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        (["10"], "2", 3, 4, 4, 6, 0.75, 1 / 12, 1.125, 0.5, 0.25),
        (["10", "2"], "30", 2, 3, 3, 6, 2 / 3, 1 / 6, 4 / 3, 0.5, 1 / 3),
        (["10"], "4", 2, 4, 2, 6, 0.5, 1 / 6, 1.5, 1.0, 4 / 7),
        (["10"], "30", 2, 4, 3, 6, 0.5, 0.0, 1.0, 0.5, 0.6),
        (["2"], "30", 3, 4, 3, 6, 0.75, 0.25, 1.5, 1.0, 1e-05),
    ]
    schema = (
        "antecedent array<string>, consequent string, n_xy long, n_x long, n_y long, n_baskets long, "
        "confidence double, interest double, lift double, std_lift double, std_lift_compat double"
    )
    return spark.createDataFrame(rows, schema)


def test_write_rules_round_trip_and_new_folders(spark, rules):
    root = scratch_folder(spark, "test_rules")
    first = write_rules(rules, root)
    second = write_rules(rules, root)
    assert first != second and ":" not in first.rsplit("/", 1)[1] and " " not in first
    back = spark.read.parquet(first)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rules.collect()))
    ordered = [r.std_lift_compat for r in back.collect()]
    assert ordered == sorted(ordered)


def test_rule_lines_use_shortest_decimals(spark, rules):
    root = scratch_folder(spark, "test_rule_lines")
    folder = write_rules(rules, root, fmt="text")
    lines = [r.value for r in spark.read.text(folder).collect()]
    assert lines[0] == "['2,30', 0.75, 0.25, 1.5, 1e-05]"
    assert "['10,2,30', 0.6666666666666666, 0.16666666666666666, 1.3333333333333333, 0.3333333333333333]" in lines
    assert len(lines) == 5
    got = {r.line for r in rules.select(rule_lines(rules).alias("line")).collect()}
    assert got == set(lines)


def test_write_top_itemsets_in_rank_order(spark):
    top = spark.createDataFrame(
        [(2, "2", "30", 3), (1, "10", "2", 3), (3, "10", "30", 2)], "rank int, item_1 string, item_2 string, support long"
    )
    path = f"{scratch_folder(spark, 'test_top')}/top"
    out = write_top_itemsets(top, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["10,2", "2,30", "10,30"]
    assert sorted(map(tuple, out.collect())) == [(1, "10,2"), (2, "2,30"), (3, "10,30")]


def _condition_rows(rng, patients=30, codes=12):
    rows = []
    for p in range(patients):
        held = rng.sample([f"c{c}" for c in range(codes)], rng.randrange(0, 8))
        for c in held:
            for _ in range(rng.choice([1, 1, 2])):
                rows.append((dt.date(2020, 1, 1), None, f"p{p}", f"e{rng.randrange(100)}", c, "made up"))
    rows.append((dt.date(2020, 1, 1), None, "p0", "e1", None, "no code"))
    return rows


def _brute_pair_counts(rows):
    baskets = {}
    for r in rows:
        if r[2] is not None and r[4] is not None:
            baskets.setdefault(r[2], set()).add(r[4])
    counts = Counter()
    for items in baskets.values():
        counts.update(combinations(sorted(items), 2))
    return counts, baskets


def _parts(rows, n, rng):
    shuffled = rows[:]
    rng.shuffle(shuffled)
    return [shuffled[i::n] for i in range(n)]


def test_incremental_pair_counts_are_exact_and_idempotent(spark):
    rng = random.Random(1)
    rows = _condition_rows(rng)
    store = scratch_folder(spark, "test_pair_store")
    parts = _parts(rows, 3, rng)
    for i, part in enumerate(parts):
        assert inc.merge_condition_batch(spark, store, spark.createDataFrame(part, readers.CONDITIONS_SCHEMA), i)
    # The same batch again is skipped; its rows under a new id add nothing.
    assert not inc.merge_condition_batch(spark, store, spark.createDataFrame(parts[1], readers.CONDITIONS_SCHEMA), 1)
    inc.merge_condition_batch(spark, store, spark.createDataFrame(parts[1], readers.CONDITIONS_SCHEMA), 3)
    got = {(r.item_1, r.item_2): r.support for r in inc.pair_count_table(spark, store).collect()}
    want, _ = _brute_pair_counts(rows)
    assert got == dict(want)
    assert inc.committed_batches(spark, store) == [0, 1, 2, 3]


def _posts(rows):
    schema = readers.NEWS_POSTS_SCHEMA
    return [
        (tid, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 0, 0, sec), "outlet", "en", text, None, sec, False)
        for tid, sec, text in rows
    ], schema


def test_signature_upsert_keeps_latest_version(spark):
    # Made-up posts: id 1 is re-collected with new text, id 2 loses its text, id 3 is repeated.
    rows_a, schema = _posts([(1, 1, "the first version of a post"), (2, 1, "a post that will be emptied"), (3, 1, "a steady post text here")])
    rows_b, _ = _posts([(1, 5, "the second version of a post"), (2, 5, None), (3, 1, "a steady post text here"), (1, 2, "an older re-collection text")])
    store = scratch_folder(spark, "test_sig_store")
    inc.merge_post_batch(spark, store, spark.createDataFrame(rows_a, schema), 0)
    inc.merge_post_batch(spark, store, spark.createDataFrame(rows_b, schema), 1)
    assert not inc.merge_post_batch(spark, store, spark.createDataFrame(rows_b, schema), 1)
    got = {r.tweet_id: r for r in inc.signature_table(spark, store).collect()}
    assert set(got) == {1, 3}
    assert got[1].collected_at == dt.datetime(2020, 1, 1, 0, 0, 5)
    docs = spark.createDataFrame([(1, "the second version of a post")], "doc_id long, text string")
    want = sim.minhash_signatures(sim.shingle_documents(docs)).first().signature
    assert got[1].signature == want and len(want) == 143


def test_latest_rows_keeps_latest_collection(spark):
    rows, schema = _posts([(1, 1, "old"), (1, 7, "new"), (2, 3, "only")])
    got = {r.tweet_id: r.text for r in sim.latest_rows(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: "new", 2: "only"}
    w = Window.partitionBy("tweet_id")
    assert sim.latest_rows(spark.createDataFrame(rows, schema)).withColumn("n", F.count("*").over(w)).where("n > 1").count() == 0


def test_corpus_store_round_trip(spark, sf0001):
    from tandem.plans import news as N

    store = f"{scratch_folder(spark, 'test_corpus_store')}/corpus"
    built = N.post_corpus(spark, sf0001, store=store)
    assert sim.corpus_exists(spark, store)
    again = N.post_corpus(spark, sf0001, store=store)
    fresh = N.post_corpus(spark, sf0001)
    for a, b in ((built.members, fresh.members), (again.members, fresh.members)):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(r.set_id for r in again.sets.collect()) == sorted(r.set_id for r in fresh.sets.collect())


def test_merging_posts_reads_each_text_in_one_pass(spark, tmp_path, monkeypatch):
    """Counting and signing shingles needs no join of the batch with itself."""
    posts = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", "a text long enough to sign"), (2, "2024-01-01 00:00:00", "short")], "tweet_id long, collected_at string, text string"
    ).withColumn("collected_at", F.col("collected_at").cast("timestamp"))
    joins, join = [], type(posts).join
    monkeypatch.setattr(type(posts), "join", lambda *a, **b: joins.append(1) or join(*a, **b))
    inc.merge_post_batch(spark, str(tmp_path), posts, 0)
    assert not joins
    assert [(r.tweet_id, len(r.signature)) for r in inc.signature_table(spark, str(tmp_path)).collect()] == [(1, 143)]
