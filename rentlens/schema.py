"""Column names and types of the listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a delivered listing CSV file, in file order.
SOURCE_COLUMNS = [
    "id", "log_price", "property_type", "room_type", "amenities", "accommodates",
    "bathrooms", "bed_type", "cancellation_policy", "cleaning_fee", "city",
    "description", "first_review", "host_has_profile_pic", "host_identity_verified",
    "host_response_rate", "host_since", "instant_bookable", "last_review", "latitude",
    "longitude", "name", "neighbourhood", "number_of_reviews", "review_scores_rating",
    "thumbnail_url", "zipcode", "bedrooms", "beds",
]

# Columns of the raw snapshot table, in table order.
SNAPSHOT_COLUMNS = ["id", "snapshot_date", "scraped_at"] + SOURCE_COLUMNS[1:]

# Columns of the business export, in table order.
EXPORT_COLUMNS = [
    "id", "log_price", "property_type", "room_type", "amenities", "accommodates", "bathrooms",
    "bed_type", "cancellation_policy", "cleaning_fee", "city", "first_review",
    "host_has_profile_pic", "host_identity_verified", "host_response_rate", "host_since",
    "instant_bookable", "last_review", "latitude", "longitude", "neighbourhood",
    "number_of_reviews", "review_scores_rating", "zipcode", "bedrooms", "beds", "price",
    "processed_date",
]

# Spark SQL type of each source column once parsed.
SOURCE_TYPES = {
    "id": "bigint", "log_price": "double", "property_type": "string",
    "room_type": "string", "amenities": "string", "accommodates": "int",
    "bathrooms": "double", "bed_type": "string", "cancellation_policy": "string",
    "cleaning_fee": "boolean", "city": "string", "description": "string",
    "first_review": "date", "host_has_profile_pic": "string",
    "host_identity_verified": "string", "host_response_rate": "string",
    "host_since": "date", "instant_bookable": "string", "last_review": "date",
    "latitude": "double", "longitude": "double", "name": "string",
    "neighbourhood": "string", "number_of_reviews": "int",
    "review_scores_rating": "double", "thumbnail_url": "string", "zipcode": "string",
    "bedrooms": "double", "beds": "double",
}

_TYPE_OBJECTS = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "boolean": T.BooleanType(), "date": T.DateType(),
}

SOURCE_SCHEMA = T.StructType(
    [T.StructField(c, _TYPE_OBJECTS[SOURCE_TYPES[c]], True) for c in SOURCE_COLUMNS]
)

# Free-text columns that the staging layer drops.
FREE_TEXT_COLUMNS = ["description", "name", "thumbnail_url"]

# Numeric columns of the raw snapshots that the profiles describe.
RAW_NUMERIC_COLUMNS = [
    "log_price", "accommodates", "bathrooms", "latitude", "longitude",
    "number_of_reviews", "review_scores_rating", "bedrooms", "beds",
]

# Categorical columns of the raw snapshots listed by the distinct-value profile.
RAW_CATEGORICAL_COLUMNS = ["room_type", "property_type", "bed_type", "cancellation_policy", "city"]

# Numeric columns of the business export used by the statistics reports.
EXPORT_NUMERIC_COLUMNS = [
    "log_price", "price", "accommodates", "bathrooms", "bedrooms", "beds",
    "number_of_reviews", "review_scores_rating",
]

# Numeric columns that outlier replacement works on.
OUTLIER_COLUMNS = [
    "accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews",
    "review_scores_rating", "price",
]

# Categorical columns of the export, in the order the frequency report uses.
EXPORT_CATEGORICAL_COLUMNS = [
    "property_type", "room_type", "bed_type", "cancellation_policy", "city",
    "neighbourhood", "host_has_profile_pic", "host_identity_verified", "instant_bookable",
]

# Date columns of the export, held as YYYY-MM-DD text.
EXPORT_DATE_COLUMNS = ["first_review", "last_review", "host_since"]

# Yes/no columns coded as 't' and 'f'.
YES_NO_COLUMNS = ["host_has_profile_pic", "host_identity_verified", "instant_bookable"]

# Cancellation policies and their strictness rank; any other value ranks 0.
POLICY_RANKS = {"super_strict_30": 3, "super_strict_60": 3, "strict": 2, "moderate": 1}

# Columns one-hot encoded for the models, in block order.
ONE_HOT_COLUMNS = ["property_type", "room_type", "city"]

# Numeric columns z-scored by the standardisation report.
STANDARDIZE_COLUMNS = [
    "accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews", "review_scores_rating",
]
