"""Quality rules, near duplicates, source mix and personal data on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from rentlens.llm import dart_minhash, disclosure, rule_ledger, source_schedule

DOCUMENTS = "doc_id long, text string, source string, n_words long, text_key string"


def documents(spark, rows):
    """Rows of id, text and source, with extra columns whose names clash with results."""
    return spark.createDataFrame([(*row, 7, "x") for row in rows], DOCUMENTS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_ledger_measures_and_ablates(spark):
    clean = words(random.Random(1), 80)
    rows = [(1, clean, "a"), (2, "a b c a b c", "a"), (3, None, None), (None, clean + " ###" * 20, "a"),
            (1, clean, "a"), (5, "same line here\n" * 40, "a"), (6, "\x1cx y z", "a")]
    docs = documents(spark, rows)
    ledger = rule_ledger.build_ledger(docs)
    by_id = {row.doc_id: row for row in ledger.collect()}
    assert ledger.count() == len(rows)
    assert (by_id[2].n_words, by_id[2].n_repeat_words, by_id[3].n_words) == (6, 6, 0)
    assert (by_id[5].n_dup_lines, by_id[6].n_words, by_id[None].n_symbols) == (39, 2, 60)
    kept = rule_ledger.keep_passing(docs, "2026-2")
    assert kept.columns == docs.columns
    assert [row.doc_id for row in kept.collect()] == [1, 1]
    costs = {row.rule: (row.rejected, row.rejected_alone)
             for row in rule_ledger.ablations(ledger, "2026-1").collect()}
    assert costs["few_words"] == (3, 2)
    assert costs["many_symbols"][0] == 1
    assert rule_ledger.keep_passing(docs.limit(0), "base").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "one two")]
    for group in range(12):
        base = words(rng, 120).split()
        for copy in range(group + 1):
            changed = list(base)
            for at in rng.sample(range(120), copy % 5):
                changed[at] = "changed"
            rows.append((len(rows), " ".join(changed)))
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else {()}
            for i, t in rows}
    name = {i: i for i in sets}
    for one in sets:
        for other in sets:
            if len(sets[one] & sets[other]) >= 0.8 * len(sets[one] | sets[other]):
                old, new = sorted((name[one], name[other]), reverse=True)
                name = {i: new if x == old else x for i, x in name.items()}
    docs = documents(spark, [(i, t, "a") for i, t in rows])
    found = {row.doc_id: row.class_id for row in dart_minhash.near_duplicates(docs).collect()}
    assert found == name
    kept = dart_minhash.drop_near_duplicates(docs.union(docs))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(name.values()))
    assert dart_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_to_members_that_joined_a_centre_are_kept(spark):
    """In one bucket, A-B-C is a chain: A is like the copies, C only like B."""
    shared = list(range(100))
    sets = {node: [*shared, 1000 + node] for node in range(40)}
    sets[40] = [*shared[:90], *range(2000, 2010)]
    sets[41] = [*shared[:80], *range(2000, 2010), *range(3000, 3010)]
    sets[42] = list(range(4000, 4100))
    hits = spark.createDataFrame([(7, len(sets), node, 100 - node) for node in sets],
                                 "bucket long, members long, node long, popularity long")
    found = dart_minhash._classes(hits, spark.createDataFrame(list(sets.items()), "node long, shingles array<long>"))
    assert {row.node: row.component for row in found.collect()} == {**dict.fromkeys(range(42), 0), 42: 42}


def test_buckets_whose_members_are_together_are_done(spark):
    """In each bucket node 0 was the centre: in 1 the others are copies, in 2 two of them differ."""
    rows = [(bucket, 1, node, node, component) for bucket, components in ((1, [0, 5, 5]), (2, [0, 5, 5, 6]))
            for node, component in enumerate(components)]
    hits = spark.createDataFrame(rows, "bucket long, shares int, node long, rank long, component long")
    left = dart_minhash.unfinished(hits, hits.where("node = 0"))
    assert [tuple(row) for row in left.collect()] == [(2, 1, 5)]


def test_weighted_signatures_estimate_similarity():
    np = pytest.importorskip("numpy")
    one, other = np.arange(40, dtype=np.uint64), np.arange(10, 50, dtype=np.uint64)
    left, right = np.where(one < 20, 2.5, 1.0), np.where(other < 20, 1.5, 1.0)
    both = defaultdict(lambda: [0.0, 0.0])
    for side, (elements, weights) in enumerate(((one, left), (other, right))):
        for element, weight in zip(elements.tolist(), weights.tolist(), strict=True):
            both[element][side] = weight
    true = sum(map(min, both.values())) / sum(map(max, both.values()))
    k = 4000
    agree = dart_minhash.dart_signature(one, left, k) == dart_minhash.dart_signature(other, right, k)
    assert abs(agree.mean() - true) < 0.04


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randint(0, 90)), rng.choice(["a", "b", "c", None])) for i in range(300)]
    rows += [(300, None, "a"), (5, rows[5][1], rows[5][2]), (None, "x y z", "d")]
    docs = documents(spark, rows)
    mixed = source_schedule.mixed_words(docs, (3.0, 1.0, 2.0), 1.5).collect()
    assert len(mixed) == len(rows)
    taken, target = Counter(), {}
    for row in mixed:
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.target <= 2 * row.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(row.size for row in mixed))
    assert all(abs(taken[x] - target[x]) <= max(2, 0.01 * target[x]) for x in target)
    again = source_schedule.mixed_words(docs.repartition(5), (3.0, 1.0, 2.0), 1.5).collect()
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, again))
    copies = source_schedule.mix_documents(docs, (3.0, 1.0, 2.0), 1.5)
    assert copies.columns == docs.columns
    assert max(Counter(row.doc_id for row in copies.collect() if row.doc_id != 5).values()) <= 2
    assert source_schedule.mixed_words(docs.limit(0), (1.0,), 1.5).count() == 0
    assert source_schedule.mix_documents(docs.limit(0), (1.0,), 1.5).count() == 0


def test_sources_stay_in_proportion_throughout_the_mix(spark):
    docs = documents(spark, [(i, f"{i} " * 20, "ab"[i % 2]) for i in range(600)])
    mixed = [row.source for row in source_schedule.mix_documents(docs, (3.0, 1.0), 1.0).collect()]
    share = mixed.count("a") / len(mixed)
    for start in range(0, len(mixed) - 100, 50):
        assert mixed[start:start + 100].count("a") / 100 == pytest.approx(share, abs=0.06)


# Made-up personal data and near misses.
PRIVATE = ["mail a.b@c-d.example.com or x@y", "ip 10.0.0.1 and 300.1.1.1 1.2.3.4.5", None, "",
           "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (743) 555-3824 now +12",
           "é😀 q@r.st_u@v.wx", "1 2 3 " * 4000, "a" * 30000]


def _luhn(digits):
    doubled = [int(x) * (1 + at % 2) for at, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def expected_spans(text):
    accept = {"email": lambda m, d: True, "ip": lambda m, d: all(int(x) <= 255 for x in m.split(".")),
              "card": lambda m, d: 12 <= len(d) <= 19 and _luhn(d), "phone": lambda m, d: 9 <= len(d) <= 15}
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = [(m.start(), number, f"{kind}:{m.start()}:{m.end()}")
             for number, (kind, pattern) in enumerate(patterns.items()) if kind != "email" or "@" in text
             for m in re.finditer(pattern, text) if accept[kind](m[0], re.sub("[^0-9]", "", m[0]))]
    return ",".join(text for *_, text in sorted(found))


def test_personal_data_is_located_and_hidden(spark):
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(PRIVATE)])
    for row in disclosure.locate_personal_data(docs).collect():
        spans = expected_spans(PRIVATE[row.doc_id] or "")
        assert row.spans == spans
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    clean = {row.doc_id: row.text for row in disclosure.sanitise(docs).collect()}
    assert clean[0] == "mail <email> or x@y"
    assert clean[2] is None and clean[8] == PRIVATE[8]


def test_revealing_terms_are_found(spark):
    rng = random.Random(6)
    rows = [(i, f"{words(rng, 20)} ask Zebulon at z@zoo.example.org {words(rng, 20)}", "a") for i in range(6)]
    rows += [(10 + i, f"{words(rng, 30)} ask anyone", "a") for i in range(60)]
    found = disclosure.locate_personal_data(documents(spark, rows)).collect()
    assert all(row.n_term == (1 if row.doc_id < 10 else 0) for row in found)


def test_copies_do_not_clear_a_disclosing_term(spark):
    """A made-up name that stands only beside its address, in one text with many copies."""
    rows = [(i, f"ask Zebulon at z@zoo.example.org {i}", "a") for i in [0] * 200 + [1, 2]]
    rows += [(3 + i, f"ask anyone at {i}", "a") for i in range(100)]
    found = disclosure.locate_personal_data(documents(spark, rows)).collect()
    assert all(row.n_term == (row.doc_id < 3) for row in found)


def test_terms_far_from_their_entity_are_hidden(spark):
    """A made-up name at the start of texts that end with its address, and in a text without it."""
    common = "the quick brown fox jumps over the lazy dog " * 5
    rows = [(i, f"Zebulon {common} {i} z@zoo.example.org", "a") for i in range(4)]
    rows += [(4, f"{common} Zebulon", "a")] + [(5 + i, f"{common} {i}", "a") for i in range(100)]
    found = disclosure.locate_personal_data(documents(spark, rows)).collect()
    assert all(row.n_term == (row.doc_id < 5) for row in found)


def test_terms_of_a_rare_entity_are_hidden_everywhere(spark):
    """A made-up name and address: one text, many copies, and a text with the name alone."""
    common = "the quick brown fox jumps over the lazy dog " * 5
    rows = [(i, f"Zebulon {common} zebulon.7@zoo.example.org", "a") for i in [0] * 50]
    rows += [(1, f"{common} Zebulon", "a")]
    rows += [(2 + i, f"{common} {i}", "a") for i in range(1200)]
    clean = {row.doc_id: row.text for row in disclosure.sanitise(documents(spark, rows)).collect()}
    assert clean[0] == f"<term> {common} <email>"
    assert clean[1] == f"{common} <term>"
    assert all(clean[i] == text for i, text, _ in rows if i > 1)


def test_only_disclosing_terms_are_hidden(spark):
    """Precision and recall on made-up people whose code name stands in all texts with their address."""
    rng = random.Random(8)
    common = [words(rng, 1) for _ in range(300)]
    rows, secret = [], {}
    for person in range(20):
        name = "code" + "".join(rng.choices("ijklm", k=6))
        for _ in range(rng.randint(4, 9)):
            # Each text also holds words that stand nowhere else.
            text = [*rng.choices(common, k=60), *words(rng, 5).split(), name, f"p{name}@{person}.example.org"]
            rng.shuffle(text)
            secret[len(rows)] = name
            rows.append((len(rows), " ".join(text), "a"))
    rows += [(len(rows) + i, " ".join(rng.choices(common, k=60)), "a") for i in range(400)]
    rows += [(None, None, "a"), (None, rows[0][1], "a"), rows[1]]
    docs = documents(spark, rows)
    hidden = {row.term for row in disclosure.revealing_terms(docs).collect()}
    right = hidden & set(secret.values())
    assert len(right) == 20 and len(right) >= 0.9 * len(hidden)
    assert disclosure.locate_personal_data(docs).count() == len(rows)
    assert disclosure.locate_personal_data(docs.limit(0)).count() == 0


def test_a_long_text_with_one_address_keeps_its_words(spark):
    long = words(random.Random(9), 20_000)
    found = disclosure.locate_personal_data(documents(spark, [(1, f"{long} a@b.example.org", "a")])).first()
    assert (found.n_email, found.n_term) == (1, 0)
