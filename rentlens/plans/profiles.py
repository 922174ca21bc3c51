"""Profiling reports over the raw snapshots and the business export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.listing import parse_percent, parse_ymd
from rentlens.operators import profiling as P
from rentlens.schema import (
    EXPORT_CATEGORICAL_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_DATE_COLUMNS,
    EXPORT_NUMERIC_COLUMNS,
    RAW_CATEGORICAL_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    SNAPSHOT_COLUMNS,
)
from rentlens.sources.tables import exports, snapshots


# --- raw snapshots -----------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw snapshots."""
    return P.table_shape(snapshots(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every raw column."""
    return P.schema_profile(snapshots(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column, only columns that have some."""
    return P.null_counts(snapshots(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and repeated listing-days in the raw snapshots."""
    return P.duplicate_counts(snapshots(spark, data_dir), ["id", "snapshot_date"])


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin equal-width histograms of the raw numeric columns."""
    return P.histograms(snapshots(spark, data_dir), RAW_NUMERIC_COLUMNS, 20)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, NULL included, of the raw categorical columns."""
    return P.distinct_values(snapshots(spark, data_dir), RAW_CATEGORICAL_COLUMNS)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per raw column."""
    return P.distinct_counts(snapshots(spark, data_dir))


def approx_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per raw column (1% rsd)."""
    return P.approx_distinct_counts(snapshots(spark, data_dir), rsd=0.01)


def zipcode_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipcodes (as stored) that map to more than one city."""
    return P.dependency_violations(snapshots(spark, data_dir), "zipcode", "city")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the raw numeric columns."""
    return P.describe_numeric(snapshots(spark, data_dir), RAW_NUMERIC_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass quartile estimates of the raw numeric columns."""
    return P.approx_quartiles(snapshots(spark, data_dir), RAW_NUMERIC_COLUMNS, accuracy=10000)


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, unique, top and freq of the raw text columns that hold codes or
    categories, zipcode included, as text exactly as landed."""
    return P.describe_text(snapshots(spark, data_dir), DESCRIBE_TEXT_COLUMNS)


DESCRIBE_TEXT_COLUMNS = ["zipcode", "city", "neighbourhood", "property_type", "room_type", "bed_type",
                         "cancellation_policy", "host_response_rate"]


# --- business export ---------------------------------------------------------

def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per set of columns missing together in the export."""
    return P.null_patterns(exports(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of each categorical value of the export."""
    df = exports(spark, data_dir)
    cols = EXPORT_CATEGORICAL_COLUMNS + ["cleaning_fee"]
    return P.value_counts(df, cols)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether listing ids repeat in the export."""
    return P.key_uniqueness(exports(spark, data_dir), "id")


def cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings by type and room, room and city, and all three, in one scan."""
    return P.grouping_counts(exports(spark, data_dir), [
        ["property_type", "room_type"], ["room_type", "city"], ["property_type", "room_type", "city"]])


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of the export's numeric columns."""
    return P.quartile_table(exports(spark, data_dir), EXPORT_NUMERIC_COLUMNS)


def sample_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of the export's numeric columns."""
    return P.skewness_table(exports(spark, data_dir), EXPORT_NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the export's non-constant numeric columns."""
    return P.correlation_matrix(exports(spark, data_dir), EXPORT_NUMERIC_COLUMNS)


def segment_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and rating by city, property type, room type and capacity."""
    out = P.segment_summary(exports(spark, data_dir),
                            ["city", "property_type", "room_type", "accommodates"], "price",
                            "review_scores_rating")
    return out.select("city", "property_type", "room_type", "accommodates", "listings",
                      "price_avg", "price_min", "price_max", "rating_avg")


def split_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and missing values of each export column, to choose how it is imputed and encoded.

    Dates, response rate and coordinates count by their parsed values, so text
    that doesn't parse is missing. Amenities are left out, as they become flags.
    """
    typed = exports(spark, data_dir).drop("amenities").withColumns({
        **{name: parse_ymd(name) for name in EXPORT_DATE_COLUMNS},
        "host_response_rate": parse_percent("host_response_rate"),
        "latitude": F.col("latitude").try_cast("double"), "longitude": F.col("longitude").try_cast("double")})
    numeric, categorical = P.select_by_type(typed, upto="price")
    kinds = {**dict.fromkeys(numeric, "numeric"), **dict.fromkeys(categorical, "categorical")}
    missing = typed.agg(*[F.count_if(F.col(name).isNull()).alias(name) for name in kinds])
    return missing.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("column"), F.lit(kind).alias("kind"), F.col(name).alias("missing"))
        for name, kind in kinds.items()])))


def iqr_outlier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric export columns with values beyond 1.5 IQR, with fences and counts."""
    return P.iqr_outliers(exports(spark, data_dir), EXPORT_NUMERIC_COLUMNS, 1.5)


def rarest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 least frequent property types."""
    return P.bottom_k_values(exports(spark, data_dir), "property_type", 26)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five export rows by id."""
    return P.first_rows(exports(spark, data_dir), "id", 5)


def find_listings_by_text(spark: SparkSession, data_dir: str, city: str = "Alderport",
                          room_prefix: str = "Entire", amenity: str = "Wifi") -> DataFrame:
    """Listings in a city, with a room-type prefix and an amenity substring."""
    df = exports(spark, data_dir)
    return P.text_match(df, equals={"city": city}, prefixes={"room_type": room_prefix},
                        contains={"amenities": amenity}).select("id", "city", "room_type", "amenities")


# --- SQL statements of the same reports, over views named after the tables ----

_RAW_NUM = ["log_price", "accommodates", "bathrooms", "latitude", "longitude",
            "number_of_reviews", "review_scores_rating", "bedrooms", "beds"]
_EXP_NUM = ["log_price", "price", "accommodates", "bathrooms", "bedrooms", "beds",
            "number_of_reviews", "review_scores_rating"]


def _union(cols, template):
    return "\nUNION ALL\n".join(template.format(c=c) for c in cols)


def _quoted(sql: str) -> str:
    """Quote the output column named ``column``, a keyword in DuckDB."""
    import re
    return re.sub(r'(?<![\w"])column(?![\w"])', '"column"', sql)


TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE listing_snapshots)) AS INTEGER) AS columns
FROM listing_snapshots
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM listing_snapshots)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_snapshots)) AS BIGINT) AS duplicate_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, snapshot_date FROM listing_snapshots)) AS BIGINT)
         AS repeated_listing_days
FROM listing_snapshots
"""

NUMERIC_HISTOGRAMS_SQL = """
WITH v AS (""" + _union(_RAW_NUM, "SELECT '{c}' AS column, CAST({c} AS DOUBLE) AS value FROM listing_snapshots WHERE {c} IS NOT NULL") + """),
r AS (SELECT column,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY column),
b AS (SELECT v.column, LEAST(1 + CAST(floor((value - lo) * 20.0 / (hi - lo)) AS BIGINT), 20) AS bin
      FROM v JOIN r USING (column)),
c AS (SELECT column, bin, count(*) AS rows FROM b GROUP BY column, bin),
g AS (SELECT column, lo, hi, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM r)
SELECT g.column, g.bin, lo + (g.bin - 1) * (hi - lo) / 20.0 AS lower, lo + g.bin * (hi - lo) / 20.0 AS upper,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM g LEFT JOIN c ON g.column = c.column AND g.bin = c.bin
"""

DISTINCT_VALUES_SQL = _union(
    ["room_type", "property_type", "bed_type", "cancellation_policy", "city"],
    "SELECT '{c}' AS column, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM listing_snapshots GROUP BY {c}")

ZIPCODE_CITY_CONFLICTS_SQL = """
SELECT zipcode, CAST(count(DISTINCT coalesce(city, chr(0) || 'null')) AS BIGINT) AS cities,
       CAST(count(*) AS BIGINT) AS rows
FROM listing_snapshots WHERE zipcode IS NOT NULL
GROUP BY zipcode HAVING count(DISTINCT coalesce(city, chr(0) || 'null')) > 1
"""

DESCRIBE_COLUMNS_SQL = _union(_RAW_NUM, """SELECT '{c}' AS column, CAST(count({c}) AS BIGINT) AS count,
  avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
  CAST(max({c}) AS DOUBLE) AS max FROM listing_snapshots""")

VALUE_COUNTS_SQL = """
WITH v AS (""" + _union(
    ["property_type", "room_type", "bed_type", "cancellation_policy", "city", "neighbourhood",
     "host_has_profile_pic", "host_identity_verified", "instant_bookable"],
    "SELECT '{c}' AS column, {c} AS value FROM listing_exports WHERE {c} IS NOT NULL") + """
  UNION ALL SELECT 'cleaning_fee', CASE WHEN cleaning_fee THEN 'true' ELSE 'false' END
  FROM listing_exports WHERE cleaning_fee IS NOT NULL),
c AS (SELECT column, value, count(*) AS rows FROM v GROUP BY column, value)
SELECT column, value, CAST(rows AS BIGINT) AS rows, rows / sum(rows) OVER (PARTITION BY column) AS share,
       CAST(row_number() OVER (PARTITION BY column ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM c
"""

KEY_UNIQUENESS_SQL = """
WITH k AS (SELECT id, count(*) AS n FROM listing_exports GROUP BY id)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_ids,
       CAST(coalesce(max(n), 0) AS BIGINT) AS max_rows_per_id,
       count(*) FILTER (WHERE n > 1) = 0 AS is_unique
FROM k
"""

CROSS_COUNTS_SQL = """
SELECT 'property_type,room_type' AS grouping, property_type, room_type, NULL::VARCHAR AS city,
       CAST(count(*) AS BIGINT) AS rows
FROM listing_exports WHERE property_type IS NOT NULL AND room_type IS NOT NULL GROUP BY property_type, room_type
UNION ALL
SELECT 'room_type,city', NULL, room_type, city, CAST(count(*) AS BIGINT)
FROM listing_exports WHERE room_type IS NOT NULL AND city IS NOT NULL GROUP BY room_type, city
UNION ALL
SELECT 'property_type,room_type,city', property_type, room_type, city, CAST(count(*) AS BIGINT)
FROM listing_exports WHERE property_type IS NOT NULL AND room_type IS NOT NULL AND city IS NOT NULL
GROUP BY property_type, room_type, city
"""

QUARTILES_SQL = _union(_EXP_NUM, """SELECT '{c}' AS column, CAST(count({c}) AS BIGINT) AS n,
  quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3
  FROM listing_exports""")

SAMPLE_SKEWNESS_SQL = _union(_EXP_NUM, """SELECT '{c}' AS column, CAST(count({c}) AS BIGINT) AS n,
  CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END AS skewness
  FROM listing_exports""")

SEGMENT_PRICE_SUMMARY_SQL = """
SELECT city, property_type, room_type, accommodates, CAST(count(*) AS BIGINT) AS listings,
       avg(price) AS price_avg, min(price) AS price_min, max(price) AS price_max,
       avg(review_scores_rating) AS rating_avg
FROM listing_exports GROUP BY city, property_type, room_type, accommodates
"""

IQR_OUTLIER_COLUMNS_SQL = """
WITH q AS (""" + _union(_EXP_NUM, """SELECT '{c}' AS column, quantile_cont({c}, 0.25) AS q1,
  quantile_cont({c}, 0.75) AS q3 FROM listing_exports""") + """),
f AS (SELECT column, q1, q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q),
v AS (""" + _union(_EXP_NUM, "SELECT '{c}' AS column, CAST({c} AS DOUBLE) AS value FROM listing_exports WHERE {c} IS NOT NULL") + """)
SELECT f.column, q1, q3, low_fence, high_fence,
       CAST(count(*) FILTER (WHERE value < low_fence) AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE value > high_fence) AS BIGINT) AS above
FROM f JOIN v ON f.column = v.column
GROUP BY f.column, q1, q3, low_fence, high_fence
HAVING count(*) FILTER (WHERE value < low_fence OR value > high_fence) > 0
"""

RAREST_CATEGORIES_SQL = """
SELECT property_type, CAST(rows AS BIGINT) AS rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT property_type, count(*) AS rows, row_number() OVER (ORDER BY count(*), property_type) AS rank
  FROM listing_exports WHERE property_type IS NOT NULL GROUP BY property_type) WHERE rank <= 26
"""

PREVIEW_ROWS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS row_number
FROM listing_exports ORDER BY id LIMIT 5
"""

FIND_LISTINGS_BY_TEXT_SQL = """
SELECT id, city, room_type, amenities FROM listing_exports
WHERE city = 'Alderport' AND starts_with(room_type, 'Entire') AND contains(amenities, 'Wifi')
"""

SCHEMA_PROFILE_SQL = """
WITH d AS (SELECT column_name, column_type, row_number() OVER () AS position
           FROM (DESCRIBE listing_snapshots))
SELECT CAST(position AS INTEGER) AS position, column_name AS column,
       CASE lower(column_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string'
            WHEN 'timestamp' THEN 'timestamp_ntz' ELSE lower(column_type) END AS type,
       CAST(CASE column_name """ + " ".join(
    f"WHEN '{c}' THEN (SELECT count({c}) FROM listing_snapshots)" for c in SNAPSHOT_COLUMNS) + """ END AS BIGINT)
         AS non_null
FROM d
"""

NULL_COUNTS_SQL = "SELECT * FROM (" + _union(
    SNAPSHOT_COLUMNS,
    "SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    "count(*) FILTER (WHERE {c} IS NULL) / count(*) AS share FROM listing_snapshots") + ") WHERE nulls > 0"

DISTINCT_COUNT_SQL = _union(
    SNAPSHOT_COLUMNS,
    "SELECT '{c}' AS column, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct FROM listing_snapshots")

NULL_PATTERNS_SQL = """
SELECT list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in EXPORT_COLUMNS) + """], lambda x: x IS NOT NULL) AS null_columns,
       CAST(count(*) AS BIGINT) AS rows
FROM listing_exports GROUP BY ALL
"""


def _corr_sql() -> str:
    cols = _EXP_NUM
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS pairs, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
                f"AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
                f"THEN {'1.0' if a == b else f'covar_samp({a}, {b}) / (stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) * stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END))'} END AS corr "
                f"FROM listing_exports")
    nonconst = " UNION ALL ".join(
        f"SELECT '{c}' AS column FROM listing_exports HAVING var_samp({c}) > 0" for c in cols)
    return ("WITH k AS (" + nonconst + "), p AS (" + " UNION ALL ".join(parts) + ") "
            "SELECT p.* FROM p WHERE col_a IN (SELECT column FROM k) AND col_b IN (SELECT column FROM k)")


CORRELATION_MATRIX_SQL = _corr_sql()

NUMERIC_HISTOGRAMS_SQL = _quoted(NUMERIC_HISTOGRAMS_SQL)
VALUE_COUNTS_SQL = _quoted(VALUE_COUNTS_SQL)
IQR_OUTLIER_COLUMNS_SQL = _quoted(IQR_OUTLIER_COLUMNS_SQL)
CORRELATION_MATRIX_SQL = _quoted(CORRELATION_MATRIX_SQL)

DESCRIBE_TEXT_COLUMNS_SQL = _quoted(_union(DESCRIBE_TEXT_COLUMNS, """SELECT '{c}' AS column,
  CAST(count({c}) AS BIGINT) AS count, CAST(count(DISTINCT {c}) AS BIGINT) AS unique,
  (SELECT {c} FROM listing_snapshots WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT CAST(count(*) AS BIGINT) FROM listing_snapshots WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC, {c} LIMIT 1) AS freq
  FROM listing_snapshots"""))

_EXPORT_KINDS = {
    "numeric": ["id", "log_price", "accommodates", "bathrooms", "number_of_reviews", "review_scores_rating",
                "bedrooms", "beds", "price"],
    "categorical": ["property_type", "room_type", "bed_type", "cancellation_policy", "cleaning_fee", "city",
                    "host_has_profile_pic", "host_identity_verified", "instant_bookable", "neighbourhood",
                    "zipcode"],
}

SPLIT_COLUMNS_BY_TYPE_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", '{kind}' AS kind, count(*) - count({c}) AS missing FROM listing_exports"
     for kind, names in _EXPORT_KINDS.items() for c in names]
    + [f"SELECT '{c}', 'numeric', count(*) - count(TRY_CAST({c} AS {kind})) FROM listing_exports"
       for c, kind in {"first_review": "DATE", "last_review": "DATE", "host_since": "DATE",
                       "latitude": "DOUBLE", "longitude": "DOUBLE"}.items()]
    + ["SELECT 'host_response_rate', 'numeric', count(*) - count(TRY_CAST(replace(host_response_rate, '%', '') "
       "AS DOUBLE)) FROM listing_exports"])
