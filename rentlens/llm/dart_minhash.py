"""Near-duplicate texts by weighted MinHash, with thrown darts.

An element with a weight owns a region of that width. Hashed darts fall on the
plane with a density of one per unit area, at places that depend on the element
only; the darts inside an element's region count, and each belongs to one
coordinate of the signature. The earliest dart of a coordinate is its value.
Two weighted sets agree in a coordinate with the probability of their weighted
Jaccard similarity. A set of n elements needs about n + k log k darts for k
coordinates, where the usual scheme hashes n * k times.

Documents that agree in a band of coordinates share a bucket. Groups of copies
may be very large, so no bucket is expanded into pairs: the member that shares
most buckets with others, the likely original, is the centre with which the
rest are compared. Similar texts form components; more and more centres follow,
until each pair in a bucket was compared or is in one component anyway. Texts
are compared by their exact sets of shingles, and no pair leaves the task that
compares it: only links between components do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from rentlens.llm.batches import map_texts
from rentlens.session import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
#: By how much the centres of a bucket grow from round to round.
MORE_CENTRES = 8
#: Members of a bucket that one task compares with its centres.
SHARE_MEMBERS = 250
#: So many text keys are sent to all tasks at most; they take 8 bytes each.
FEW_TEXTS = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Cumulative Poisson(1) probabilities, for the number of darts in a unit cell.
_DARTS = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))


def mix(values: np.ndarray, salt: int) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    with np.errstate(over="ignore"):
        x = values + np.uint64(salt + 1) * _MIX
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _unit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0 ** -53


def shingles(text: str) -> np.ndarray:
    """Hashes of the distinct five-word shingles, ascending.

    A text of fewer words is one shingle, a text without words has none.
    """
    words = text.encode().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):
        rolled = mix(rolled ^ hashed[at:at + len(rolled)], at)
    return np.unique(rolled)


def dart_signature(elements: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The earliest dart of each of ``k`` coordinates, as 64-bit values.

    Weights are positive. The upper half of a value is the dart's time.
    """
    signature = np.full(k, np.iinfo(np.uint64).max, np.uint64)
    cells = np.ceil(weights).astype(np.int64)
    element = np.repeat(elements, cells)
    weight = np.repeat(weights, cells)
    column = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    element = mix(element ^ mix(column.astype(np.uint64), 1), 2)
    # Time goes by in unit steps until each coordinate has its dart.
    enough = k * np.log(k) + 2 * k
    step, steps = 0, max(1, int(np.ceil(enough / weights.sum())))
    while True:
        times = np.tile(np.arange(step, step + steps, dtype=np.uint64), len(element))
        cell = mix(np.repeat(element, steps) ^ mix(times, 3), 4)
        number = np.searchsorted(_DARTS, _unit(cell))
        dart = np.repeat(cell, number)
        nth = np.arange(len(dart)) - np.repeat(np.cumsum(number) - number, number)
        dart = mix(dart ^ mix(nth.astype(np.uint64), 5), 6)
        inside = (np.repeat(np.repeat(column, steps), number) + _unit(mix(dart, 7))
                  < np.repeat(np.repeat(weight, steps), number))
        dart, time = dart[inside], np.repeat(times, number)[inside]
        when = ((time + _unit(mix(dart, 8))) * 2 ** 16).astype(np.uint64) << np.uint64(32)
        np.minimum.at(signature, (mix(dart, 9) % np.uint64(k)).astype(np.int64),
                      when | (dart & np.uint64(0xFFFFFFFF)))
        if (signature != np.iinfo(np.uint64).max).all():
            return signature
        step, steps = step + steps, steps


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _sign(texts: list[str], keys: list[int]) -> tuple[list, ...]:
    """Each text's key, the key of its set of shingles, and its buckets."""
    sets, buckets = [], []
    for text in texts:
        elements = shingles(text)
        sets.append(int(_signed(mix(elements, 10).sum(keepdims=True, dtype=np.uint64))[0]))
        if len(elements):
            signature = dart_signature(elements, np.ones(len(elements)), BANDS * ROWS)
            bands = signature.reshape(BANDS, ROWS)
            folded = mix(np.arange(BANDS, dtype=np.uint64), 11)
            for row in range(ROWS):
                folded = mix(folded ^ bands[:, row], 12)
            buckets.append(_signed(folded))
        else:
            buckets.append([])
    return keys, sets, buckets


_LINKS = pa.schema([("centre", pa.int64()), ("node", pa.int64())])


def link_similar(centres: pa.Table, members: pa.Table) -> pa.Table:
    """``centre, node``: components with a centre and a member that are similar, each pair once.

    Both tables have ``component`` and ``shingles``. Only texts of different components are compared.
    """
    if not centres.num_rows or not members.num_rows:
        return _LINKS.empty_table()
    sets = pa.chunked_array([*centres["shingles"].chunks, *members["shingles"].chunks]).combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    _, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    n, first = centres.num_rows, starts[centres.num_rows]
    component = members["component"].to_numpy()
    found, marked = set(), np.zeros(len(shingle), np.int64)
    for at, own in enumerate(centres["component"].to_pylist()):
        chosen = shingle[starts[at]:starts[at] + sizes[at]]
        marked[chosen] = 1
        common = np.add.reduceat(marked[shingle[first:]], starts[n:] - first)
        marked[chosen] = 0
        similar = common >= SIMILARITY * (sizes[at] + sizes[n:] - common)
        found.update((own, other) for other in np.unique(component[similar & (component != own)]).tolist())
    return pa.table(list(map(pa.array, zip(*found, strict=True))) if found else [[], []], schema=_LINKS)


def unfinished(hits: DataFrame, centres: DataFrame) -> DataFrame:
    """``bucket, shares, largest`` of the buckets that have pairs to compare, with their largest component.

    A bucket is done when the members that were never a centre are in one
    component. ``centres`` has those rows of ``hits`` that were one.
    """
    columns = ["bucket", "shares", "component", "rank"]
    rows = hits.select(*columns, F.lit(1).alias("n")).union(centres.select(*columns, F.lit(-1).alias("n")))
    parts = rows.groupBy("bucket", "shares", "component").agg(
        F.sum("n").alias("size"), F.min("rank").alias("rank")).where("size > 0")
    return parts.groupBy("bucket", "shares").agg(
        F.max_by("component", F.struct("size", "rank")).alias("largest"),
        F.count("*").alias("parts")).where("parts > 1").drop("parts")


def _classes(hits: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` of the nodes of ``sets``.

    ``hits`` has ``bucket, members, node, popularity``. A centre is compared
    with all members of its bucket outside its own component, so it needs no
    further turn. The largest component of a bucket comes last: the few outside
    meet its members, not the other way round. New links join whole components,
    so each search for components works on their names alone. Buckets that are
    done are dropped before former centres are taken out of the others, so the
    many rows of a large group of copies don't pass through that join.
    """
    named = sets.select("node", F.col("node").alias("component"))
    shares = F.ceil(F.col("members") / SHARE_MEMBERS).cast("int")
    every_share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    rank = F.struct((-F.col("popularity")).alias("popularity"), "node")
    hits = hits.select("bucket", shares.alias("shares"), F.pmod(F.hash("node"), shares).alias("share"),
                       "node", rank.alias("rank"), F.col("node").alias("component"))
    columns, centres, cell = hits.columns, 1, ["bucket", "share"]
    centre = hits.limit(0)
    while True:
        largest = unfinished(hits, centre).select("bucket", "largest", every_share)
        hits = written(hits.join(largest, cell).select(*columns, "largest"))
        if hits.isEmpty():
            return named
        hits = hits.join(centre.select("bucket", "node"), ["bucket", "node"], "left_anti")
        turn = F.row_number().over(Window.partitionBy("bucket").orderBy("rank"))
        centre = written(hits.where("component != largest").withColumn("turn", turn)
                         .where(F.col("turn") <= centres).select(*columns))
        left = centre.join(sets, "node").select("bucket", every_share, "component",
                                                F.col("shingles").alias("shingles"))
        right = hits.join(sets, "node").select(*cell, "component", "shingles")
        links = written(left.groupBy(*cell).cogroup(right.groupBy(*cell))
                        .applyInArrow(link_similar, from_arrow_schema(_LINKS)).distinct())
        hits = hits.select(*columns)
        if not links.isEmpty():
            names = components(links).toDF("component", "name")
            name = F.coalesce("name", "component").alias("component")
            hits, centre = (rows.join(names, "component", "left").select(
                *[column for column in columns if column != "component"], name).select(*columns)
                for rows in (hits, centre))
            named = named.join(names, "component", "left").select("node", name)
        centres *= MORE_CENTRES


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``centre, node``.

    Each node takes the smallest name among its neighbours and then that
    name's own name, until nothing changes.
    """
    both = written(links.union(links.select("node", "centre")).toDF("node", "other").distinct())
    named = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        names = named.select(F.col("node").alias("other"), F.col("component").alias("name"))
        nearest = (both.join(names, "other").groupBy("node").agg(F.min("name").alias("near"))
                   .join(named.select("node", "component"), "node")
                   .select("node", F.least("near", "component").alias("other"),
                           F.col("component").alias("before")))
        named = written(nearest.join(names, "other").select(
            "node", F.least("other", "name").alias("component"), "before"))
        if named.where("component != before").isEmpty():
            return named.select("node", "component")


def classify(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, class`` of every row of ``docs``.

    Rows share a class if a chain of texts leads from one to the other, each
    with a Jaccard similarity of at least 0.8 to the next in five-word
    shingles. Texts with the same shingles are always together; so are all
    texts without words, nulls among them. ``text_key`` is ``xxhash64`` of the
    text. Repeated rows and null ids are kept.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    made = pa.schema([("text_key", pa.int64()), ("node", pa.int64()),
                      ("buckets", pa.list_(pa.int64()))])
    signed = written(map_texts(keyed, made, _sign, "doc_id", "text", "text_key"))

    nodes = signed.groupBy("node").agg(F.first("buckets").alias("buckets"),
                                       F.min("text_key").alias("text_key"))
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    # Near copies share many buckets; of those with the same members, one will do.
    shared = (placed.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("one"),
                                           F.bit_xor(F.xxhash64("node", F.lit(1))).alias("other"))
              .where("members > 1").groupBy("members", "one", "other").agg(F.min("bucket").alias("bucket")))
    hits = written(placed.join(shared.select("bucket", "members"), "bucket"))
    popular = written(hits.groupBy("node").agg(F.sum("members").alias("popularity"))
                      .join(nodes.select("node", "text_key"), "node"))

    made = pa.schema([("shingles", pa.list_(pa.int64()))])
    if popular.count() <= FEW_TEXTS:  # small enough to leave the other texts out before the shuffle
        keyed = keyed.join(F.broadcast(popular.select("text_key")), "text_key", "left_semi")
    # Copies are dropped before the shuffle.
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    compared = texts.join(popular.select("text_key", "node"), "text_key")
    sets = written(map_texts(compared, made, lambda texts: [[_signed(shingles(x)) for x in texts]], "node"))
    classes = _classes(hits.join(popular.drop("text_key"), "node"), sets)
    return signed.join(classes, "node", "left").select(
        "doc_id", "text_key", F.coalesce("component", "node").alias("class"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, class_size`` of every row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` of the class, null if it has none.
    """
    classes = written(classify(docs))
    named = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"),
                                         F.count("*").alias("class_size"))
    return classes.join(named, "class").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` from each class, that with the smallest id; all columns stay."""
    classes = classify(docs)
    kept = classes.groupBy("class").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_text_key"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_doc_id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"))
    same = (F.col("_key") == F.col("_text_key")) & F.col("_doc_id").eqNullSafe(F.col("_id"))
    return rows.join(kept, same).dropDuplicates(["_doc_id", "_key"]).select("doc.*")
