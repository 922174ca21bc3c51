"""Feature encoding: amenity tags, splits, one-hot, scaling and PCA.

Learned state (vocabularies, categories, means, components) is computed by
distributed aggregates; only per-column statistics or per-category lists,
whose size is bounded by the schema or the number of categories, reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.listing import hash_bucket

# Characters that separate amenity tags in the tag-list text.
TAG_LIST_CHARS = '{}"'

# Rows whose flags one task makes distinct.
ROWS_PER_TASK = 20_000


def amenity_tokens(c: Column | str) -> Column:
    """Tags of a tag-list text: braces and quotes removed, split at commas,
    one leading space removed from each piece, empty pieces dropped."""
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.translate(c, TAG_LIST_CHARS, ""), ",")
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, "^ ", ""))
    return F.filter(stripped, lambda t: t != "")


def amenity_vocabulary(df: DataFrame, column: str = "amenities") -> DataFrame:
    """(tag, rows): every distinct tag and the rows carrying it."""
    return (df.select(F.explode(F.array_distinct(amenity_tokens(column))).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("rows")))


def _alias_map(aliases: DataFrame) -> DataFrame:
    return aliases.select(F.col("variant"), F.col("canonical"))


def canonical_tag(tag_col: str, aliases: DataFrame) -> tuple[DataFrame, Column]:
    return _alias_map(aliases), F.coalesce(F.col("canonical"), F.col(tag_col))


def substring_matches(texts: DataFrame, key: Sequence[str], text_col: str, vocabulary: DataFrame) -> DataFrame:
    """(key..., name), distinct, for every vocabulary (tag, name) whose tag occurs in the text as a substring.

    A tag holds none of ``,{}"``, so it can only occur inside one of the text's
    runs free of those characters. The runs are few and repeat across rows, so
    the substring test runs once per distinct run: every substring of a run
    whose length is a tag length is equi-joined to the vocabulary. No pair of
    rows and tags is ever formed. The outer join keeps Spark from broadcasting
    the rows, which would leave all matches to the few tasks that hold the runs.
    """
    runs = texts.select(*key, F.explode(F.array_distinct(F.split(F.col(text_col), r'[,{}"]'))).alias("run"))
    runs = runs.where(F.length("run") > 0)
    vocab = vocabulary.select("tag", "name").distinct()
    lengths = vocab.agg(F.collect_set(F.length("tag")).alias("all")).first()["all"]
    distinct_runs = runs.select("run").distinct()
    size = F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))
    fitting = distinct_runs.select("run", size.alias("size")).where("size <= length(run)")
    subs = (fitting.withColumn("at", F.explode(F.expr("sequence(1, length(run) - size + 1)")))
            .select("run", F.expr("substring(run, at, size)").alias("tag")))
    run_names = subs.join(vocab, "tag").groupBy("run").agg(F.collect_set("name").alias("names"))
    tasks = 1 + texts.count() // ROWS_PER_TASK
    return (runs.join(run_names, "run", "left")
            .select(*key, F.explode_outer("names").alias("name")).where(F.col("name").isNotNull())
            .repartition(tasks, *key).distinct())


def amenity_flags(df: DataFrame, aliases: DataFrame, key: str = "id", column: str = "amenities",
                  vocabulary: DataFrame | None = None) -> DataFrame:
    """(key, tag) for each set flag, variants merged into their canonical tag.

    The vocabulary defaults to the tags of ``df`` itself.
    """
    vocab = amenity_vocabulary(df, column) if vocabulary is None else vocabulary
    texts = df.select(key, column).where(F.col(column).isNotNull()).dropDuplicates([key])
    amap, name = canonical_tag("tag", aliases)
    named = (vocab.join(F.broadcast(amap), vocab["tag"] == amap["variant"], "left")
             .select("tag", name.alias("name")))
    return substring_matches(texts, [key], column, named).withColumnRenamed("name", "tag")


def canonical_tags(df: DataFrame, aliases: DataFrame, key: Sequence[str], column: str = "amenities") -> DataFrame:
    """(key..., tag) for each distinct tag of a row, variants replaced by their canonical tag."""
    tags = df.select(*key, F.explode(amenity_tokens(column)).alias("tag"))
    amap, tag = canonical_tag("tag", aliases)
    return (tags.join(F.broadcast(amap), tags["tag"] == amap["variant"], "left")
            .select(*key, tag.alias("tag")).distinct())


def amenity_prevalence(df: DataFrame, aliases: DataFrame, key: str = "id", group: str = "city",
                       column: str = "amenities") -> DataFrame:
    """Share of listings in each group holding each canonical tag."""
    listings = df.select(key, group, column).dropDuplicates([key])
    canon = canonical_tags(listings, aliases, [key, group], column)
    counts = canon.groupBy(group, "tag").agg(F.count(F.lit(1)).alias("listings"))
    totals = listings.groupBy(group).agg(F.count(F.lit(1)).alias("_total")).withColumnRenamed(group, "_g")
    return (counts.join(totals, counts[group].eqNullSafe(totals["_g"]))
            .select(group, "tag", "listings", (F.col("listings") / F.col("_total")).alias("share")))


def split_assignment(df: DataFrame, key: str = "id", seed: int = 0, test_percent: int = 20) -> DataFrame:
    """Attach bucket (0..99) and split ('train'/'test') from a hash of the key."""
    bucket = hash_bucket(key, seed, 100)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < test_percent, F.lit("test")).otherwise(F.lit("train")))


def category_lists(train: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column over training rows."""
    long = (train.select(*[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot([], list(columns), "column", "value").where(F.col("value").isNotNull())
            .groupBy("column", "value").count())
    found: dict[str, list[str]] = {c: [] for c in columns}
    for r in long.select("column", "value").collect():
        found[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in found.items()}


def one_hot_columns(categories: dict[str, list[str]], columns: Sequence[str]) -> list[Column]:
    """0/1 expressions, one per category, blocks in ``columns`` order."""
    out = []
    for c in columns:
        for v in categories.get(c, []):
            out.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
    return out


def mean_and_pop_std(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standardize(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / sd, or x - mean when sd is 0; NULL stays NULL."""
    out = {}
    for c, (mean, sd) in stats.items():
        x = F.col(c).cast("double") - F.lit(mean).cast("double")
        out[c] = x / F.lit(sd) if sd else x
    return df.withColumns(out)


def fit_pca_by_variance(train: DataFrame, features: str, threshold: float = 0.95):
    """PCA on a vector column, keeping the fewest components over ``threshold``.

    MLlib computes the covariance with a distributed Gramian; only the d x d
    matrix reaches the driver. Returns (model, k, means) where ``means`` must
    be subtracted before projection, since MLlib does not centre on transform.
    """
    from pyspark.ml.stat import Summarizer

    means = train.select(Summarizer.mean(F.col(features)).alias("m")).first()["m"]
    d = len(means)
    model = PCA(k=d, inputCol=features, outputCol="_pca_all").fit(train)
    cum, k = 0.0, d
    for i, v in enumerate(model.explainedVariance.toArray()):
        cum += float(v)
        if cum > threshold:
            k = i + 1
            break
    return model, k, [float(m) for m in means]


def centre_vector(df: DataFrame, features: str, means: Sequence[float], out: str) -> DataFrame:
    """Subtract ``means`` element-wise from a vector column."""
    from pyspark.ml.functions import array_to_vector
    lit_means = F.array(*[F.lit(float(m)) for m in means])
    centred = F.zip_with(vector_to_array(F.col(features)), lit_means, lambda x, m: x - m)
    return df.withColumn(out, array_to_vector(centred))


def project(df: DataFrame, model, k: int, means: Sequence[float], features: str, out: str) -> DataFrame:
    """The first k principal components of the centred feature vector."""
    centred = centre_vector(df, features, means, "_centred")
    m = model.copy({model.inputCol: "_centred", model.outputCol: "_pca_all"})
    projected = m.transform(centred)
    arr = vector_to_array(F.col("_pca_all"))
    return projected.withColumn(out, F.slice(arr, 1, k)).drop("_centred", "_pca_all")


def assemble(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(df)


def exact_median(df: DataFrame, column: str) -> float | None:
    from rentlens.operators.cleaning import medians
    return medians(df, [column])[column]
