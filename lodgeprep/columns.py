"""Named column sets of the listing feeds and the typed layouts of the clean tables.

The historical feed arrives as text with 70+ columns; the latest feed as a database table with
45 columns. The cleaning jobs work on fixed projections of them, listed here in output order.
"""

from __future__ import annotations

# The 34 listing columns of the clean table, in output order.
CORE34 = [
    "id", "name", "host_name", "host_response_time", "host_listings_count",
    "host_verifications", "host_identity_verified", "neighbourhood", "city", "latitude",
    "longitude", "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds",
    "amenities", "price", "security_deposit", "guests_included", "extra_people",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "review_scores_rating", "instant_bookable", "month",
    "minimum_minimum_nights", "maximum_maximum_nights", "calculated_host_listings_count",
    "cancellation_policy",
]

# CORE34 plus host and date fields, in the order of the host-aware clean table.
HOST38 = [
    "id", "name", "host_name", "last_scraped", "host_response_time", "host_listings_count",
    "host_verifications", "host_since", "host_is_superhost", "host_identity_verified",
    "neighbourhood", "city", "latitude", "longitude", "property_type", "room_type",
    "accommodates", "bathrooms", "bedrooms", "beds", "amenities", "price", "security_deposit",
    "guests_included", "extra_people", "availability_30", "availability_60", "availability_90",
    "availability_365", "number_of_reviews", "review_scores_rating", "instant_bookable", "month",
    "minimum_minimum_nights", "maximum_maximum_nights", "calculated_host_listings_count",
    "cancellation_policy", "last_review",
]

REVIEW_SUBSCORES = [
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value",
]

# The detailed view of the historical feed: description and review sub-scores added.
DETAIL41 = [
    "id", "name", "description", "host_name", "host_response_time", "host_listings_count",
    "host_verifications", "host_identity_verified", "neighbourhood", "city", "latitude",
    "longitude", "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds",
    "amenities", "price", "security_deposit", "guests_included", "extra_people",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "review_scores_rating", *REVIEW_SUBSCORES, "instant_bookable",
    "cancellation_policy", "month", "minimum_minimum_nights", "maximum_maximum_nights",
    "calculated_host_listings_count",
]

# The availability view of the historical feed.
WIDE51 = [
    "id", "name", "description", "transit", "host_name", "host_response_time",
    "host_is_superhost", "host_listings_count", "host_verifications", "host_identity_verified",
    "neighbourhood", "smart_location", "zipcode", "latitude", "longitude", "property_type",
    "room_type", "accommodates", "bathrooms", "bedrooms", "beds", "amenities", "price",
    "security_deposit", "guests_included", "extra_people", "has_availability",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "review_scores_rating", *REVIEW_SUBSCORES, "instant_bookable", "cancellation_policy",
    "month", "minimum_minimum_nights", "maximum_minimum_nights", "minimum_maximum_nights",
    "maximum_maximum_nights", "minimum_nights_avg_ntm", "maximum_nights_avg_ntm",
    "number_of_reviews_ltm", "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms", "calculated_host_listings_count_shared_rooms",
]

# The columns both feeds share natively (the latest feed lacks the six backfilled ones).
LATEST34 = [
    "id", "name", "host_name", "host_response_time", "host_listings_count",
    "host_verifications", "host_identity_verified", "neighbourhood", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds", "amenities",
    "price", "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "review_scores_rating", *REVIEW_SUBSCORES, "instant_bookable",
    "minimum_minimum_nights", "maximum_maximum_nights", "calculated_host_listings_count",
]

# Columns the latest feed is given by backfill, in the order they are appended.
BACKFILLED6 = ["security_deposit", "guests_included", "extra_people", "cancellation_policy",
               "month", "city"]

# LATEST34 plus the backfilled columns: the shape in which both feeds are merged.
MERGE40 = LATEST34 + BACKFILLED6

# Clean table types, by column.
CLEAN_TYPES = {
    "id": "bigint", "host_listings_count": "int", "latitude": "double", "longitude": "double",
    "accommodates": "int", "bathrooms": "int", "bedrooms": "int", "beds": "int",
    "price": "double", "security_deposit": "double", "guests_included": "int",
    "extra_people": "int", "availability_30": "int", "availability_60": "int",
    "availability_90": "int", "availability_365": "int", "number_of_reviews": "int",
    "review_scores_rating": "int", "minimum_minimum_nights": "int",
    "maximum_maximum_nights": "int", "calculated_host_listings_count": "int",
}


def clean_ddl(columns: list[str], overrides: dict[str, str] | None = None) -> str:
    """DDL string of a clean layout: typed columns from CLEAN_TYPES, the rest text."""
    types = dict(CLEAN_TYPES, **(overrides or {}))
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
