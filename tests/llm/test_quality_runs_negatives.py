"""Quality model, periodic runs and hard negatives against brute force and held-out labels."""

import random
import zlib

from pyspark.sql import functions as F

from rentlens.llm import hard_negatives, periodic_runs, quality_model


def runs_by_definition(words):
    """Every run of ``words``, found by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for at, equal in enumerate(same):
            if equal:
                continue
            length = at - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length]
                          for p in range(1, period))
            if at > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_their_definition(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "b " * 5, "b " * 6, "x y " * 9, "a b " * 5000 + "c"]
    for _ in range(400):
        words = []
        while len(words) < 50:
            words += rng.choices("abc", k=rng.randint(0, 4))
            words += rng.choices("ab", k=rng.randint(1, 5)) * rng.randint(1, 7)
        texts.append("\t".join(words))
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(None, "b " * 6, 0), (1, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    assert [tuple(run) for run in by_id[None].runs] == [(0, 6, 1)] and by_id[None].collapsed == "b"
    assert [tuple(run) for run in by_id[7].runs] == [(0, 10000, 2)] and by_id[7].collapsed == "a b c"
    for number in (*range(7), *range(8, len(texts))):
        words = [word.decode() for word in (texts[number] or "").encode().split()]
        runs = runs_by_definition(words)
        again = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in by_id[number].runs] == runs
        assert by_id[number].collapsed == " ".join(w for at, w in enumerate(words) if at not in again)
    digests = periodic_runs.run_digests(docs.where("doc_id IN (0, 5)")).orderBy("doc_id").collect()
    assert tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert tuple(digests[1])[1:6] == (1, 0, 6, 1, 6000)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_COMPONENTS", 1500)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    rng = random.Random(5)
    rows = [(i, 0 if i % 3 == 0 else rng.randint(0, 4), [rng.randint(-9, 12) for _ in range(12)])
            for i in range(600)]
    usable = {i: (label, vector) for i, label, vector in rows}
    rows += [(600, None, [1] * 12), (None, 1, [1] * 12), (601, 1, None), (602, 1, [None] * 12), rows[50], rows[51]]
    vectors = spark.createDataFrame([(*row, 0) for row in rows],
                                    "vec_id long, label int, weights array<long>, score int")
    expected = set()
    for anchor in range(0, 600, 25):
        own, vector = usable[anchor]
        scored = sorted((-sum(map(int.__mul__, vector, other)), i)
                        for i, (_, other) in usable.items() if i != anchor)
        for positive, i in [x for x in scored if usable[x[1]][0] == own][:5]:
            hits = [x for x in scored if usable[x[1]][0] != own and -50 * positive <= -100 * x[0] <= -95 * positive]
            expected |= {(anchor, i, rank + 1, j, -positive, -score)
                         for rank, (score, j) in enumerate(hits[:3])}
    found = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 25 == 0).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected
    assert hard_negatives.mine_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_quality_is_learnt_from_labels(spark):
    rng = random.Random(3)
    words = ["river", "stone", "walks", "the", "of", "under", "bright", "Morning,", "quiet."]

    def text(good):  # bad texts are made up: shouted, or full of symbols
        chosen = rng.choices(words, k=rng.randint(30, 200))
        kind = rng.random()
        return " ".join(x if good else x.upper() + "!!" if kind < 0.5 else x + "%&#" for x in chosen)

    rows = [(i, text(i % 3 > 0), 0.0) for i in range(600)]
    rows += [(600, None, 0.0), (601, "", 0.0), (None, rows[1][1], 0.0), (1, rows[1][1], 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 1) for i in range(600)] + [(5, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = quality_model.score_documents(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= row.score <= 1 for row in found)
    assert all(row.predicted == (row.score >= 0.7) for row in found)
    held_out = [row for row in found if row.held_out]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in held_out)
    right = sum(row.predicted == (row.doc_id % 3 > 0) for row in held_out if row.doc_id < 600)
    assert right >= 0.98 * (len(held_out) - 2)
    unlabelled = quality_model.score_documents(docs, labels.limit(0)).collect()
    assert {row.score for row in unlabelled} == {0.5}
    assert quality_model.score_documents(docs.limit(0), labels).count() == 0
