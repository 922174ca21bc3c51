"""Feature preparation reports over the business export.

Rows sharing an id in the export are copies: statistics are learnt from every
row, copies included, and each job returns one row per distinct id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.listing import (
    days_since_epoch,
    log_offset,
    parse_percent,
    parse_ymd,
    policy_rank,
    yes_no_flag,
)
from rentlens.operators import cleaning as C
from rentlens.operators import encoding as E
from rentlens.schema import (
    EXPORT_DATE_COLUMNS,
    ONE_HOT_COLUMNS,
    OUTLIER_COLUMNS,
    POLICY_RANKS,
    STANDARDIZE_COLUMNS,
    YES_NO_COLUMNS,
)
from rentlens.sources.tables import amenity_aliases, exports

IMPUTE_MEDIAN_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews",
                         "review_scores_rating", "price", "log_price",
                         "first_review_days", "last_review_days", "host_since_days"]
IMPUTE_MODE_COLUMNS = ["property_type", "room_type", "bed_type", "cancellation_policy", "city",
                       "neighbourhood", "host_has_profile_pic", "host_identity_verified",
                       "host_response_rate", "instant_bookable", "zipcode"]


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key; rows sharing a key are identical copies."""
    return df.dropDuplicates([key])


def with_day_numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_days": days_since_epoch(parse_ymd(c)) for c in EXPORT_DATE_COLUMNS})


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dates, day numbers, response rate, coordinates and log capacity."""
    df = one_per_id(exports(spark, data_dir))
    dates = {c: parse_ymd(c) for c in EXPORT_DATE_COLUMNS}
    return df.select(
        "id",
        *[dates[c].alias(c) for c in EXPORT_DATE_COLUMNS],
        *[days_since_epoch(dates[c]).alias(f"{c}_days") for c in EXPORT_DATE_COLUMNS],
        parse_percent("host_response_rate").alias("response_rate"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        log_offset("accommodates").alias("log_accommodates"),
        log_offset("beds").alias("log_beds"),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and date columns with NULLs replaced by the column median."""
    df = with_day_numbers(exports(spark, data_dir)).select("id", *IMPUTE_MEDIAN_COLUMNS)
    stats = C.medians(df, IMPUTE_MEDIAN_COLUMNS)
    return C.impute_median(one_per_id(df), IMPUTE_MEDIAN_COLUMNS, stats)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns with NULLs replaced by the most frequent value."""
    df = exports(spark, data_dir).select("id", *IMPUTE_MODE_COLUMNS)
    stats = C.modes(df, IMPUTE_MODE_COLUMNS)
    return C.impute_mode(one_per_id(df), IMPUTE_MODE_COLUMNS, stats)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows complete in every column but the mostly empty neighbourhood."""
    return exports(spark, data_dir).drop("neighbourhood").na.drop("any")


def replace_outliers_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of IQR outlier replacement by the median."""
    df = exports(spark, data_dir).select("id", *OUTLIER_COLUMNS)
    from rentlens.operators.stats import frequency_table
    fences = C._collect_fences(C.fence_stats(frequency_table(df, OUTLIER_COLUMNS)), OUTLIER_COLUMNS)
    return C.apply_outlier_rounds(one_per_id(df), OUTLIER_COLUMNS, {c: [f] for c, f in fences.items()})


def replace_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier replacement repeated until no column has values beyond its fences."""
    df = exports(spark, data_dir).select("id", *OUTLIER_COLUMNS)
    rounds = C.outlier_rounds(df, OUTLIER_COLUMNS, 1.5, 100)
    return C.apply_outlier_rounds(one_per_id(df), OUTLIER_COLUMNS, rounds)


def collapse_rare_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 least frequent property types mapped to 'Other'."""
    df = exports(spark, data_dir).select("id", "property_type")
    rare = C.rare_values(df, "property_type", 26)
    return C.collapse_values(one_per_id(df), "property_type", rare)


def encode_cancellation_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation policy as a strictness rank 0..3."""
    df = one_per_id(exports(spark, data_dir).select("id", "cancellation_policy"))
    return df.select("id", policy_rank("cancellation_policy", POLICY_RANKS).alias("policy_rank"))


def encode_yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """t/f columns and the cleaning fee as 1/0."""
    df = one_per_id(exports(spark, data_dir).select("id", *YES_NO_COLUMNS, "cleaning_fee"))
    return df.select("id", *[yes_no_flag(c).alias(c) for c in YES_NO_COLUMNS],
                     F.col("cleaning_fee").cast("int").alias("cleaning_fee"))


def scale_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review and host dates as (days - min) / max."""
    df = exports(spark, data_dir).select("id", *[days_since_epoch(parse_ymd(c)).alias(c) for c in EXPORT_DATE_COLUMNS])
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in EXPORT_DATE_COLUMNS],
                 *[F.max(c).alias(f"hi_{c}") for c in EXPORT_DATE_COLUMNS]).first()
    return one_per_id(df).select("id", *[
        F.try_divide(F.col(c) - F.lit(row[f"lo_{c}"]), F.lit(row[f"hi_{c}"]).cast("double")).alias(c)
        for c in EXPORT_DATE_COLUMNS])


def amenity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct amenity tag and the rows carrying it."""
    return E.amenity_vocabulary(exports(spark, data_dir))


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tag) for each amenity flag set by substring match, synonyms merged."""
    return E.amenity_flags(exports(spark, data_dir), amenity_aliases(spark, data_dir))


def amenity_prevalence_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's listings offering each canonical amenity."""
    return E.amenity_prevalence(exports(spark, data_dir), amenity_aliases(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split from an md5 bucket of the id."""
    ids = exports(spark, data_dir).select("id").distinct()
    return E.split_assignment(ids, "id", seed=0).select("id", "bucket", "split")


def _with_split(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return E.split_assignment(exports(spark, data_dir).select("id", *cols), "id", seed=0)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks for property type, room type and city, learnt on training rows."""
    df = _with_split(spark, data_dir, *ONE_HOT_COLUMNS)
    cats = E.category_lists(df.where(F.col("split") == "train"), ONE_HOT_COLUMNS)
    exprs = E.one_hot_columns(cats, ONE_HOT_COLUMNS)
    width = len(exprs)
    return one_per_id(df).select("id", F.lit(width).cast("int").alias("width"),
                                 F.array(*exprs).cast("array<double>").alias("features"))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _with_split(spark, data_dir, *STANDARDIZE_COLUMNS)
    stats = E.mean_and_pop_std(df.where(F.col("split") == "train"), STANDARDIZE_COLUMNS)
    return E.standardize(df, stats)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns z-scored by the training mean and population deviation."""
    return one_per_id(_standardized(spark, data_dir)).select("id", *STANDARDIZE_COLUMNS)


def pca_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest principal components of the standardized columns over 95% of variance."""
    z = _standardized(spark, data_dir).na.drop(subset=STANDARDIZE_COLUMNS)
    z = E.assemble(z, STANDARDIZE_COLUMNS, "_x")
    model, k, means = E.fit_pca_by_variance(z.where(F.col("split") == "train"), "_x", 0.95)
    out = E.project(one_per_id(z), model, k, means, "_x", "components")
    return out.select("id", F.lit(k).cast("int").alias("k"), "components")


def price_above_median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the price is above the training median price, else 0."""
    df = _with_split(spark, data_dir, "price")
    median = C.medians(df.where(F.col("split") == "train"), ["price"])["price"]
    label = F.when(F.col("price").isNull(), F.lit(None)).when(F.col("price") > F.lit(median), 1).otherwise(0)
    return one_per_id(df).select("id", "split", "price", label.cast("int").alias("label"))


_DATE = "TRY_CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE)"

PARSE_LISTING_FIELDS_SQL = """
SELECT DISTINCT id,
  """ + ", ".join(f"{_DATE.format(c=c)} AS {c}" for c in EXPORT_DATE_COLUMNS) + """,
  """ + ", ".join(f"CAST(date_diff('day', DATE '1970-01-01', {_DATE.format(c=c)}) AS INTEGER) AS {c}_days"
                  for c in EXPORT_DATE_COLUMNS) + """,
  TRY_CAST(left(host_response_rate, length(host_response_rate) - 1) AS DOUBLE) AS response_rate,
  TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
  ln(accommodates + 0.1) AS log_accommodates, ln(beds + 0.1) AS log_beds
FROM listing_exports
"""

_DAYS = """(SELECT *, """ + ", ".join(
    f"date_diff('day', DATE '1970-01-01', {_DATE.format(c=c)}) AS {c}_days" for c in EXPORT_DATE_COLUMNS
) + " FROM listing_exports)"

IMPUTE_MEDIAN_SQL = (
    "WITH d AS " + _DAYS + ", m AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.5) AS m_{c}" for c in IMPUTE_MEDIAN_COLUMNS) + " FROM d) "
    "SELECT DISTINCT id, " + ", ".join(
        f"CAST(coalesce({c}, m_{c}) AS DOUBLE) AS {c}" for c in IMPUTE_MEDIAN_COLUMNS) + " FROM d, m")

IMPUTE_MODE_SQL = (
    "WITH " + ", ".join(
        f"m_{c} AS (SELECT {c} AS v FROM listing_exports WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1)" for c in IMPUTE_MODE_COLUMNS) +
    " SELECT DISTINCT id, " + ", ".join(
        f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}" for c in IMPUTE_MODE_COLUMNS) + " FROM listing_exports")

DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT * EXCLUDE (neighbourhood) FROM listing_exports WHERE " + " AND ".join(
        f"{c} IS NOT NULL" for c in [
            "id", "log_price", "property_type", "room_type", "amenities", "accommodates", "bathrooms",
            "bed_type", "cancellation_policy", "cleaning_fee", "city", "first_review",
            "host_has_profile_pic", "host_identity_verified", "host_response_rate", "host_since",
            "instant_bookable", "last_review", "latitude", "longitude", "number_of_reviews",
            "review_scores_rating", "zipcode", "bedrooms", "beds", "price", "processed_date"]))

_FENCES = ", ".join(
    f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}, "
    f"quantile_cont({c}, 0.5) AS md_{c}" for c in OUTLIER_COLUMNS)

REPLACE_OUTLIERS_ONCE_SQL = (
    "WITH f AS (SELECT " + _FENCES + " FROM listing_exports) SELECT DISTINCT id, " + ", ".join(
        f"CAST(CASE WHEN {c} < lo_{c} OR {c} > hi_{c} THEN md_{c} ELSE {c} END AS DOUBLE) AS {c}"
        for c in OUTLIER_COLUMNS) + " FROM listing_exports, f")

COLLAPSE_RARE_PROPERTY_TYPES_SQL = """
WITH r AS (SELECT property_type FROM listing_exports WHERE property_type IS NOT NULL
           GROUP BY property_type ORDER BY count(*), property_type LIMIT 26)
SELECT DISTINCT id, CASE WHEN property_type IN (SELECT property_type FROM r) THEN 'Other'
                         ELSE property_type END AS property_type
FROM listing_exports
"""

ENCODE_CANCELLATION_POLICY_SQL = """
SELECT DISTINCT id, CAST(CASE cancellation_policy WHEN 'super_strict_30' THEN 3 WHEN 'super_strict_60' THEN 3
  WHEN 'strict' THEN 2 WHEN 'moderate' THEN 1 ELSE 0 END AS INTEGER) AS policy_rank
FROM listing_exports
"""

ENCODE_YES_NO_FLAGS_SQL = "SELECT DISTINCT id, " + ", ".join(
    f"CAST(CASE {c} WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INTEGER) AS {c}" for c in YES_NO_COLUMNS
) + ", CAST(cleaning_fee AS INTEGER) AS cleaning_fee FROM listing_exports"

SCALE_REVIEW_DATES_SQL = (
    "WITH d AS (SELECT id, " + ", ".join(
        f"date_diff('day', DATE '1970-01-01', {_DATE.format(c=c)}) AS {c}" for c in EXPORT_DATE_COLUMNS) +
    " FROM listing_exports), s AS (SELECT " + ", ".join(
        f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in EXPORT_DATE_COLUMNS) + " FROM d) "
    "SELECT DISTINCT id, " + ", ".join(
        f"CAST(({c} - lo_{c}) AS DOUBLE) / hi_{c} AS {c}" for c in EXPORT_DATE_COLUMNS) + " FROM d, s")

_TOKENS = ("list_filter(list_transform(string_split(translate(amenities, '{}\"', ''), ','), "
           "lambda t: regexp_replace(t, '^ ', '')), lambda t: t <> '')")

AMENITY_VOCABULARY_SQL = f"""
SELECT tag, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT DISTINCT r, unnest(toks) AS tag FROM (
    SELECT row_number() OVER () AS r, {_TOKENS} AS toks FROM listing_exports WHERE amenities IS NOT NULL))
GROUP BY tag
"""

AMENITY_FLAGS_SQL = f"""
WITH vocab AS (SELECT DISTINCT unnest({_TOKENS}) AS tag FROM listing_exports WHERE amenities IS NOT NULL),
hits AS (SELECT DISTINCT e.id, v.tag FROM listing_exports e JOIN vocab v ON contains(e.amenities, v.tag))
SELECT DISTINCT h.id, coalesce(a.canonical, h.tag) AS tag
FROM hits h LEFT JOIN amenity_aliases a ON h.tag = a.variant
"""

AMENITY_PREVALENCE_BY_CITY_SQL = f"""
WITH l AS (SELECT DISTINCT id, city, amenities FROM listing_exports),
t AS (SELECT DISTINCT l.id, l.city, coalesce(a.canonical, x.tag) AS tag
      FROM (SELECT id, city, unnest({_TOKENS}) AS tag FROM l) x
      JOIN l USING (id) LEFT JOIN amenity_aliases a ON x.tag = a.variant),
tot AS (SELECT city, count(*) AS n FROM l GROUP BY city)
SELECT t.city, t.tag, CAST(count(*) AS BIGINT) AS listings, count(*) / max(tot.n) AS share
FROM t JOIN tot ON t.city IS NOT DISTINCT FROM tot.city
GROUP BY t.city, t.tag
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT id, CAST(('0x' || left(md5('0:' || CAST(id AS VARCHAR)), 8))::UBIGINT % 100 AS INTEGER) AS bucket,
       CASE WHEN ('0x' || left(md5('0:' || CAST(id AS VARCHAR)), 8))::UBIGINT % 100 < 20 THEN 'test'
            ELSE 'train' END AS split
FROM (SELECT DISTINCT id FROM listing_exports)
"""

_SPLIT = ("(SELECT *, CASE WHEN ('0x' || left(md5('0:' || CAST(id AS VARCHAR)), 8))::UBIGINT % 100 < 20 "
          "THEN 'test' ELSE 'train' END AS split FROM listing_exports)")

STANDARDIZE_FEATURES_SQL = (
    "WITH e AS " + _SPLIT + ", s AS (SELECT " + ", ".join(
        f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in STANDARDIZE_COLUMNS) +
    " FROM e WHERE split = 'train') SELECT DISTINCT id, " + ", ".join(
        f"CASE WHEN s_{c} = 0 THEN {c} - m_{c} ELSE ({c} - m_{c}) / s_{c} END AS {c}"
        for c in STANDARDIZE_COLUMNS) + " FROM e, s")

PRICE_ABOVE_MEDIAN_LABEL_SQL = (
    "WITH e AS " + _SPLIT + ", m AS (SELECT quantile_cont(price, 0.5) AS med FROM e WHERE split = 'train') "
    "SELECT DISTINCT id, split, price, CAST(CASE WHEN price IS NULL THEN NULL WHEN price > med THEN 1 ELSE 0 END "
    "AS INTEGER) AS label FROM e, m")

ONE_HOT_CATEGORIES_SQL = (
    "WITH e AS " + _SPLIT + ", " + ", ".join(
        f"c_{c} AS (SELECT list(DISTINCT {c} ORDER BY {c}) AS cats FROM e WHERE split = 'train' AND {c} IS NOT NULL)"
        for c in ONE_HOT_COLUMNS) +
    " SELECT DISTINCT id, CAST(" + " + ".join(f"len((SELECT cats FROM c_{c}))" for c in ONE_HOT_COLUMNS) +
    " AS INTEGER) AS width, " + " || ".join(
        f"list_transform((SELECT cats FROM c_{c}), lambda v: CASE WHEN {c} = v THEN 1.0 ELSE 0.0 END)"
        for c in ONE_HOT_COLUMNS) + " AS features FROM e")
