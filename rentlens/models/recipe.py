"""The listing feature recipe, fitted on training rows and applied to any rows.

Steps, in order: parse dates, response rate, coordinates and zipcode; fill
numeric and date columns with training medians; drop the neighbourhood
column and rows still incomplete; truncate rating, bedrooms and beds; scale
dates by (x - min) / max; replace outliers by the training rounds of median
replacement; collapse the 26 rarest property types into 'Other'; encode the
policy rank and yes/no columns; log-transform beds and capacity; add amenity
flags (substring match, synonyms merged) and one-hot categories; z-score with
training means and population deviations; project on the principal
components that explain 95% of the training variance.

Every statistic is a distributed aggregate over the training rows; the
fitted state is a small JSON document that is saved, with the MLlib PCA model,
as stages of the price model's pipeline.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.listing import (
    days_since_epoch,
    log_offset,
    normalize_postal_code,
    parse_percent,
    parse_ymd,
    policy_rank,
    yes_no_flag,
)
from rentlens.models.table_stage import TableFunction
from rentlens.operators import cleaning as C
from rentlens.operators import encoding as E
from rentlens.schema import EXPORT_DATE_COLUMNS, ONE_HOT_COLUMNS, POLICY_RANKS
from rentlens.session import checkpointed, written

MEDIAN_COLUMNS = ["log_price", "accommodates", "bathrooms", "first_review", "host_response_rate",
                  "host_since", "last_review", "latitude", "longitude", "number_of_reviews",
                  "review_scores_rating", "bedrooms", "beds", "price"]
REQUIRED_COLUMNS = ["property_type", "room_type", "bed_type", "cancellation_policy", "cleaning_fee",
                    "city", "host_has_profile_pic", "host_identity_verified", "instant_bookable",
                    "zipcode", "processed_date"] + MEDIAN_COLUMNS
TRUNCATED_COLUMNS = ["review_scores_rating", "bedrooms", "beds"]
OUTLIER_FEATURES = ["accommodates", "bathrooms", "first_review", "host_response_rate", "host_since",
                    "last_review", "latitude", "longitude", "number_of_reviews", "review_scores_rating",
                    "bedrooms", "beds"]
NUMERIC_FEATURES = ["accommodates", "bathrooms", "cancellation_policy", "cleaning_fee", "first_review",
                    "host_identity_verified", "host_response_rate", "host_since", "instant_bookable",
                    "last_review", "latitude", "longitude", "number_of_reviews", "review_scores_rating",
                    "bedrooms", "beds"]


@dataclass
class RecipeState:
    medians: dict = field(default_factory=dict)
    date_ranges: dict = field(default_factory=dict)
    outlier_rounds: dict = field(default_factory=dict)
    rare_types: list = field(default_factory=list)
    amenity_groups: list = field(default_factory=list)
    categories: dict = field(default_factory=dict)
    means: list = field(default_factory=list)
    scales: list = field(default_factory=list)
    pca_means: list = field(default_factory=list)
    k: int = 0
    width: int = 0


def _parse(df: DataFrame) -> DataFrame:
    cols = {c: days_since_epoch(parse_ymd(c)).cast("double") for c in EXPORT_DATE_COLUMNS}
    cols.update({
        "host_response_rate": parse_percent("host_response_rate"),
        "latitude": F.col("latitude").try_cast("double"),
        "longitude": F.col("longitude").try_cast("double"),
        "zipcode": normalize_postal_code("zipcode"),
        "processed_date": parse_ymd("processed_date"),
    })
    for c in ["log_price", "accommodates", "bathrooms", "number_of_reviews", "review_scores_rating",
              "bedrooms", "beds", "price"]:
        cols[c] = F.col(c).cast("double")
    return df.withColumns(cols)


def _after_impute(df: DataFrame, st: RecipeState) -> DataFrame:
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(st.medians.get(c)).cast("double"))
                             for c in MEDIAN_COLUMNS})
    kept = filled.drop("neighbourhood").na.drop("any", subset=REQUIRED_COLUMNS)
    return kept.withColumns({c: F.col(c).cast("int").cast("double") for c in TRUNCATED_COLUMNS})


def _scale_dates(df: DataFrame, st: RecipeState) -> DataFrame:
    out = {}
    for c in EXPORT_DATE_COLUMNS:
        lo, hi = st.date_ranges.get(c, (None, None))
        out[c] = F.try_divide(F.col(c) - F.lit(lo), F.lit(hi).cast("double"))
    return df.withColumns(out)


def _encode(df: DataFrame, st: RecipeState) -> DataFrame:
    df = C.collapse_values(df, "property_type", st.rare_types)
    return df.withColumns({
        "cancellation_policy": policy_rank("cancellation_policy", POLICY_RANKS).cast("double"),
        "cleaning_fee": F.col("cleaning_fee").cast("int").cast("double"),
        "host_identity_verified": F.coalesce(yes_no_flag("host_identity_verified"), F.lit(0)).cast("double"),
        "instant_bookable": F.coalesce(yes_no_flag("instant_bookable"), F.lit(0)).cast("double"),
        "beds": log_offset("beds"),
        "accommodates": log_offset("accommodates"),
    })


def _raw_features(df: DataFrame, st: RecipeState) -> Column:
    parts: list[Column] = [F.col(c).cast("double") for c in NUMERIC_FEATURES]
    text = F.coalesce(F.col("amenities"), F.lit(""))
    for _, members in st.amenity_groups:
        hit = None
        for m in members:
            h = text.contains(m)
            hit = h if hit is None else hit | h
        parts.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
    parts += E.one_hot_columns(st.categories, ONE_HOT_COLUMNS)
    return F.array(*parts)


def _standardized(raw: Column, st: RecipeState) -> Column:
    """Element-wise (x - mean) / scale against literal arrays of the training statistics."""
    means = F.array(*[F.lit(float(m)) for m in st.means])
    scales = F.array(*[F.lit(float(s)) for s in st.scales])
    return F.zip_with(F.zip_with(raw, means, lambda x, m: x - m), scales, lambda x, s: x / s)


class ListingRecipe:
    """Estimator of the feature recipe. ``fit`` learns only from ``train``."""

    def __init__(self, rare_k: int = 26, iqr_k: float = 1.5, max_rounds: int = 100,
                 variance: float = 0.95):
        self.rare_k = rare_k
        self.iqr_k = iqr_k
        self.max_rounds = max_rounds
        self.variance = variance

    def fit(self, train: DataFrame, aliases: DataFrame) -> FittedRecipe:
        st = RecipeState()
        parsed = _parse(train)
        st.medians = C.medians(parsed, MEDIAN_COLUMNS)
        kept = _after_impute(parsed, st)
        kept = checkpointed(kept)
        ranges = kept.agg(*[F.min(c).alias(f"lo_{c}") for c in EXPORT_DATE_COLUMNS],
                          *[F.max(c).alias(f"hi_{c}") for c in EXPORT_DATE_COLUMNS]).first()
        st.date_ranges = {c: (ranges[f"lo_{c}"], ranges[f"hi_{c}"]) for c in EXPORT_DATE_COLUMNS}
        scaled = _scale_dates(kept, st)
        cols = OUTLIER_FEATURES + ["price"]
        st.outlier_rounds = C.outlier_rounds(scaled, cols, self.iqr_k, self.max_rounds)
        cleaned = C.apply_outlier_rounds(scaled, cols, st.outlier_rounds)
        st.rare_types, st.categories = rare_and_categories(cleaned, self.rare_k)
        encoded = _encode(cleaned, st)
        st.amenity_groups = amenity_groups(encoded, aliases)
        # Written once: the statistics below read the features about ten times.
        raw = written(encoded.select(array_to_vector(_raw_features(encoded, st)).alias("_raw")), "raw-features")
        from pyspark.ml.stat import Summarizer
        summ = raw.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_raw")).alias("s")).first()["s"]
        n = float(summ["count"])
        st.means = [float(x) for x in summ["mean"].toArray()]
        pop_sd = [((float(v) * (n - 1) / n) ** 0.5) if n > 1 else 0.0 for v in summ["variance"].toArray()]
        st.scales = [s if s > 0 else 1.0 for s in pop_sd]
        st.width = len(st.means)
        z = raw.select(array_to_vector(_standardized(vector_to_array(F.col("_raw")), st)).alias("_z"))
        model, k, means = E.fit_pca_by_variance(z, "_z", self.variance)
        st.k, st.pca_means = k, means
        return FittedRecipe(st, model)


def rare_and_categories(df: DataFrame, rare_k: int) -> tuple[list[str], dict[str, list[str]]]:
    """The rare property types and the one-hot categories, from one count.

    One (column, value) aggregate over the categorical columns gives both:
    the ``rare_k`` least frequent property types (ties by value) and the
    sorted categories each column has once those are collapsed into
    'Other'. The counts are per category, bounded by the category lists.
    """
    counts = (df.select(*[F.col(c).cast("string").alias(c) for c in ONE_HOT_COLUMNS])
              .unpivot([], ONE_HOT_COLUMNS, "column", "value").where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).collect())
    per_col: dict[str, list[tuple[int, str]]] = {c: [] for c in ONE_HOT_COLUMNS}
    for r in counts:
        per_col[r["column"]].append((r["rows"], r["value"]))
    rare = [v for _, v in sorted(per_col["property_type"])[:rare_k]]
    cats = {c: sorted(v for _, v in per_col[c]) for c in ONE_HOT_COLUMNS}
    if rare:
        kept = set(cats["property_type"]) - set(rare)
        cats["property_type"] = sorted(kept | {"Other"})
    return rare, cats


def amenity_groups(df: DataFrame, aliases: DataFrame) -> list[tuple[str, list[str]]]:
    """Canonical tags with the vocabulary tags that set them, sorted by tag.

    The vocabulary (distinct tags of the training rows) is bounded by the
    number of distinct amenity names, not by the number of rows.
    """
    vocab = E.amenity_vocabulary(df).select("tag")
    amap = aliases.select("variant", "canonical")
    pairs = (vocab.join(F.broadcast(amap), vocab["tag"] == amap["variant"], "left")
             .select(F.coalesce("canonical", "tag").alias("canon"), "tag").collect())
    groups: dict[str, list[str]] = {}
    for r in pairs:
        groups.setdefault(r["canon"], []).append(r["tag"])
    return [(k, sorted(v)) for k, v in sorted(groups.items())]


def centred_features(df: DataFrame, state: dict, clean_label: bool) -> DataFrame:
    """``id, price, label`` and the centred feature vector ``_centred`` of the rows the recipe keeps.

    ``state`` has the fields of ``RecipeState``. ``price`` is the raw price;
    ``label`` is the price after the training outlier rounds when
    ``clean_label`` is set (training rows), else the raw price.
    """
    st = RecipeState(**state)
    parsed = _parse(df.withColumn("_raw_price", F.col("price")))
    kept = _scale_dates(_after_impute(parsed, st), st)
    cols = OUTLIER_FEATURES + (["price"] if clean_label else [])
    encoded = _encode(C.apply_outlier_rounds(kept, cols, st.outlier_rounds), st)
    label = F.col("price") if clean_label else F.col("_raw_price").cast("double")
    rows = encoded.select("id", F.col("_raw_price").alias("price"), label.alias("label"),
                          array_to_vector(_standardized(_raw_features(encoded, st), st)).alias("_z"))
    return E.centre_vector(rows, "_z", st.pca_means, "_centred").drop("_z")


def first_components(df: DataFrame, k: int) -> DataFrame:
    """``features``: the first ``k`` of the principal components in ``_components``."""
    chosen = array_to_vector(F.slice(vector_to_array("_components"), 1, k))
    return df.select("id", "price", "label", chosen.alias("features"))


class FittedRecipe:
    """What the recipe learnt, as stages of a pipeline that can be saved."""

    def __init__(self, state: RecipeState, pca: PCAModel):
        self.state = state
        self.pca = pca

    def stages(self, clean_label: bool = False) -> list[Transformer]:
        pca = self.pca.copy({self.pca.inputCol: "_centred", self.pca.outputCol: "_components"})
        here = "rentlens.models.recipe"
        return [TableFunction(f"{here}:centred_features", state=asdict(self.state), clean_label=clean_label),
                pca, TableFunction(f"{here}:first_components", k=self.state.k)]

    def transform(self, df: DataFrame, clean_label: bool) -> DataFrame:
        """(id, price, label, features) for the rows the recipe keeps."""
        return PipelineModel(self.stages(clean_label)).transform(df)
