"""Declared schemas and the codes of the activity log.

Every table is read with a declared ``StructType`` so that scans never infer
types and filters on typed columns reach the Parquet reader.
"""

from pyspark.sql import types as T

# The annual sale day, as a month-and-day code.
SALE_DAY = 1111
# The season's year: day codes carry no year, so dates are read in this year.
SEASON_YEAR = 2026
# The first day of the season (11 May), start of the weekly windows.
SEASON_START = 511

# action_type codes
CLICK, CART, PURCHASE, FAVOURITE = 0, 1, 2, 3
ENGAGEMENT_CODES = (CART, PURCHASE, FAVOURITE)

# age_range codes that name a band; 1 to 3 are the bands under 30
AGE_BANDS = (1, 2, 3, 4, 5, 6, 7, 8)
YOUNG_BANDS = (1, 2, 3)
# gender codes that are known; 2 means unknown
GENDERS = (0, 1)

# Header line of the delivered activity-log CSV files.
LOG_HEADER = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
LOG_FIELDS = LOG_HEADER.split(",")

USER_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("time_stamp", T.IntegerType()),
    T.StructField("action_type", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
])

TRAIN_PAIRS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

TEST_PAIRS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
])

SKIP_USERS = T.StructType([T.StructField("user_id", T.LongType())])

ITEM_PRICES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("valid_from", T.IntegerType()),
    T.StructField("price_cents", T.LongType()),
])

LOG_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Parsed activity rows from raw lines: the log's seven fields, typed.
PARSED_LOG = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("time_stamp", T.IntegerType()),
    T.StructField("action_type", T.IntegerType()),
])

TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "skip_users": SKIP_USERS,
    "log_lines": LOG_LINES,
    "item_prices": ITEM_PRICES,
}

# The ten model features, in vector order.
PROFILE_FEATURES = ["age_range", "gender"]
ACTIVITY_FEATURES = [
    "total_logs", "unique_item_ids", "categories", "browse_days",
    "one_clicks", "shopping_carts", "purchase_times", "favourite_times",
]
FEATURES = PROFILE_FEATURES + ACTIVITY_FEATURES
