"""Corpus operators on small documents, against brute force and by what they promise."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus import DOCS, documents, odd_documents, prose
from reelhouse.llm import (decontamination, exact_dedup, line_dedup, mixing, sharding,
                           simhash_dedup, toxicity)
from reelhouse.session import new_path


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def benchmark(spark, texts=("",)):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


STAGES = {
    "shards": lambda spark, docs: sharding.shard_documents(docs, 3),
    "near": lambda spark, docs: simhash_dedup.drop_near_duplicates(docs),
    "benchmark": lambda spark, docs: decontamination.drop_contaminated(docs, benchmark(spark)),
    "mix": lambda spark, docs: mixing.mix(docs),
    "lines": lambda spark, docs: line_dedup.drop_repeated_lines(docs),
    "toxicity": lambda spark, docs: toxicity.drop_toxic(docs, labels(spark)),
}


@pytest.mark.parametrize("stage", STAGES)
def test_odd_rows_and_empty_tables(spark, stage):
    docs = odd_documents(spark)
    out = STAGES[stage](spark, docs)
    assert sorted(out.columns) == sorted(docs.columns)
    kept = out.count()
    if stage == "near":  # null, empty and blank texts are one group, three rows are copies
        assert kept == 4
    elif stage != "mix":
        assert kept == docs.count()
    assert STAGES[stage](spark, docs.limit(0)).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark):
    texts = [prose(i, 20 + i % 90) for i in range(600)] + [prose(7, 27)] * 20 + [None]
    rows = sharding.shard_index(documents(spark, texts), 7).collect()
    size, slots, homes = Counter(), defaultdict(set), defaultdict(set)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].add(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(rows) == len(texts) and sorted(size) == list(range(7))
    assert max(size.values()) < 1.2 * min(size.values())
    assert all(found == set(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values())


def test_tree_cuts_equal_brute_force(spark):
    drawn = random.Random(5)
    xs, ys = drawn.sample(range(1000), 300), drawn.sample(range(3000), 300)
    items = [(key, float(drawn.randint(1, 9)), float(x), float(y))
             for key, (x, y) in enumerate(zip(xs, ys))]
    spread = [max(xs) - min(xs), max(ys) - min(ys)]
    expected = {}

    def cut(rows, first, leaves):
        if leaves == 1:
            expected.update((row[0], first) for row in rows)
            return
        _, axis = max(((max(r[2 + d] for r in rows) - min(r[2 + d] for r in rows)) / spread[d], d)
                      for d in (0, 1))
        goal, before, sides = sum(r[1] for r in rows) * (leaves // 2) / leaves, 0.0, ([], [])
        for row in sorted(rows, key=lambda r: r[2 + axis]):
            sides[before + row[1] / 2 >= goal].append(row)
            before += row[1]
        cut(sides[0], first, leaves // 2)
        cut(sides[1], first + leaves // 2, leaves - leaves // 2)
    cut(items, 0, 7)
    table = spark.createDataFrame(items, "key long, weight double, x double, y double")
    got = {r.key: r.leaf for r in sharding.kd_leaves(table, ["x", "y"], 7).collect()}
    assert got == expected


def test_sources_with_a_long_common_beginning_are_told_apart(spark):
    rows = [(n, prose(n), "en", f"https://site.example/source-{n % 4}", 0) for n in range(400)]
    homes = defaultdict(set)
    for r in sharding.shard_documents(spark.createDataFrame(rows, DOCS), 4).collect():
        homes[r.source].add(r.shard)
    # Nearly equal sources need not fill their shards exactly, so a neighbour may take a few.
    assert all(len(found) <= 2 for found in homes.values())


def test_places_in_sorted_order_span_all_ranges(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 10)
    names = ["", "=", "=é", "=z"] + [f"=common/{n:03d}" for n in range(90)]
    table = spark.createDataFrame([(n,) for n in names * 2], "name string")
    got = sharding.with_ranks(table.withColumn("text", F.col("name")), "name").collect()
    ordered = sorted(names, key=str.encode)
    assert {(r.text, r.name) for r in got} == {(n, ordered.index(n) + 1.0) for n in names}
    assert len(got) == 2 * len(names)


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = [prose(i, 300) for i in range(12)]
    texts += [t.replace(t.split()[40], "changed", 1) for t in texts for _ in (0,)] + ["", None, "a"]
    rows = simhash_dedup.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == group


def test_large_bucket_is_joined_by_few_links():
    import numpy as np
    values = np.array([(1 << i) | (1 << j) for i in range(30) for j in range(i)], np.uint64)
    links = simhash_dedup.near_links(values, 2)
    assert len(links) == len(values) - 1


def test_exact_duplicates_across_files_and_restarts(spark):
    texts = ["One", "ONE", "two", None, "", "Éa", "éa", "one"]
    folder, state = new_path(spark, "docs"), new_path(spark, "state")
    documents(spark, texts).repartition(3).write.parquet(folder)
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark, folder, state).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {0: 7, 1: 7, 7: 7, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6}
    assert rows[0].group_size == 3 and rows[7].kept and not rows[0].kept
    assert rows[1].text_sha256 == hashlib.sha256(b"one").hexdigest()
    spark.createDataFrame([(20, "TWO", "en", "s", 3)], DOCS).write.mode("append").parquet(folder)
    later = exact_dedup.remember_texts(spark, folder, state).where("group_size > 1")
    assert sorted(r.keep_id for r in later.collect()) == [4, 7, 20]


def test_repeated_passages_go_and_every_line_stays_somewhere(spark):
    shared = ["s1", "s2", "s3", "s4", "s5"]
    texts = ["\n".join(x) for x in (["a", *shared, "b"], [*shared, "c"], ["d", "s2", "s3", "e"],
                                    ["f", "s3", "s4", "s5", "f"], ["r"] * 7)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(4)] == [texts[0], "c", texts[2], "f\nf"]
    assert got[1].removed_lines == 5
    before = {line for t in texts for line in t.split("\n")}
    assert {line for r in got.values() for line in r.text.split("\n")} == before


def test_sources_reach_their_targets(spark):
    docs = documents(spark, [prose(i, 30 + i % 50) for i in range(900)])
    rows = mixing.mixture(docs).collect()
    total = sum(r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.doc_id % 3] += r.taken
        target[r.doc_id % 3] = r.target
        assert r.taken in [n * r["size"] for n in range(4)]
    assert [round(target[i] / total, 3) for i in range(3)] == [0.625, 0.25, 0.125]
    assert all(abs(taken[i] - target[i]) <= 80 for i in range(3))
    assert mixing.mix(docs).count() == sum(r.taken // r["size"] for r in rows)


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, None: 970 / 3})


def test_benchmark_items_are_found_despite_replaced_words(spark):
    item = prose(100, 40).split()
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(item)]
    texts = [prose(1) + " " + " ".join(item).upper(), prose(2) + " " + " ".join(changed), prose(3), None]
    docs, items = documents(spark, texts), benchmark(spark, [" ".join(item), None, "too short"])
    found = decontamination.benchmark_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 0)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 3}


def test_short_benchmark_items_are_found_whole(spark):
    items = benchmark(spark, ["Name the five largest moons", "why", None, "", "a b c d e f g h"])
    texts = ["so: name the FIVE largest moons!", "name the five larger moons", "x a b c d e f g h",
             "a b c d e f g", "why", None]
    found = decontamination.benchmark_overlaps(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.start, r.agree, r.compared) for r in found} == {
        (0, 0, 1, 5, 5), (2, 4, 1, 8, 8), (4, 1, 0, 1, 1)}


def test_parts_of_benchmark_items_are_found_wherever_they_stand(spark):
    item = prose(100, 50).split()
    other = prose(1, 200).split()
    texts = [" ".join(other[:at] + item[:25] + other[at:]) for at in range(0, 60, 6)]
    texts += [" ".join(other[:30] + item[:25] + ["inserted"] + item[25:] + other[30:]),
              " ".join(other[:30] + item[20:29] + other[30:])]
    found = decontamination.benchmark_overlaps(documents(spark, texts),
                                               benchmark(spark, [" ".join(item)])).collect()
    assert sorted(r.doc_id for r in found) == list(range(11))
    assert all(r.agree >= 25 and 5 * r.agree >= 4 * r.compared for r in found)


def test_longest_stretch_equals_brute_force():
    import numpy as np
    for seed in range(200):
        same = np.random.default_rng(seed).random(seed % 40) < 0.7
        spans = [b - a for a in range(len(same)) for b in range(a + 1, len(same) + 1)
                 if 5 * same[a:b].sum() >= 4 * (b - a)]
        start, end = decontamination.longest_stretch(same)
        assert 5 * same[start:end].sum() >= 4 * (end - start)
        assert min(12, max(spans, default=0)) <= end - start <= max(spans, default=0)


def test_toxic_words_are_learned_and_found_in_held_out_texts(spark):
    # "grumble" and "snark" stand for insults.
    texts = [prose(i, 80) + (" grumble snark" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    known = labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(400)])
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, known)).where(toxicity.held_out())
    wrong = scored.where((F.col("toxicity") >= toxicity.THRESHOLD) != (F.col("doc_id") % 4 == 0))
    assert scored.count() > 100 and wrong.count() <= 3


def test_toxic_words_that_ordinary_texts_hold_now_and_then_are_learned(spark):
    # "grumble" stands for an insult: four times in toxic texts, once in every eighth other one.
    texts = [prose(i, 80) + " grumble" * (4 if i % 4 == 0 else i % 8 == 1) for i in range(800)]
    docs = documents(spark, texts)
    known = labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(800)])
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, known)).where(toxicity.held_out())
    wrong = scored.where((F.col("toxicity") >= toxicity.THRESHOLD) != (F.col("doc_id") % 4 == 0))
    assert scored.count() > 200 and wrong.count() <= 6
