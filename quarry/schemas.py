"""Column layouts of the inputs the jobs read."""

from pyspark.sql import types as T

# The 24 hotel listing fields in file order; zero-based position = index in this list.
HOTEL_FIELDS = [
    "hotel_id", "hotel_name", "address", "province", "city", "district", "star", "brand",
    "opened_year", "room_count", "channel", "lowest_price", "rating", "review_count",
    "total_nights", "sold_nights", "stayed_nights", "direct_base_a", "direct_base_b",
    "direct_success_a", "direct_success_b", "metric_21", "updated_on", "remark",
]

HOTEL_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in HOTEL_FIELDS])

PLAY_FIELDS = ["user_id", "song_id", "num"]
PLAY_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PLAY_FIELDS])

STUDENT_FIELDS = ["id", "name", "age"]
STUDENT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in STUDENT_FIELDS])

SALES_DATE_FIELDS = ["date_id", "year_month", "the_year", "the_month", "the_day", "weekday", "week_of_year", "quarter",
                     "ten_day", "half_month"]
SALES_ORDER_FIELDS = ["order_number", "location_id", "date_id"]
SALES_LINE_FIELDS = ["order_number", "row_num", "item_id", "qty", "price", "amount"]
SALES_LINE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in SALES_LINE_FIELDS]
)

VISIT_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType(), True),
    T.StructField("visitor_id", T.LongType(), True),
    T.StructField("client_ip", T.StringType(), True),
    T.StructField("visit_time", T.TimestampType(), True),
    T.StructField("page_type", T.StringType(), True),
    T.StructField("visiturl", T.StringType(), True),
    T.StructField("page_title", T.StringType(), True),
    T.StructField("referrer", T.StringType(), True),
    T.StructField("user_agent", T.StringType(), True),
])
VISIT_FIELDS = [f.name for f in VISIT_SCHEMA.fields]

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])
