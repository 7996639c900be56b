"""Fixed schemas of the input tables.

Tables are read with these schemas instead of inferred ones, so a file with
an unexpected layout fails at the scan instead of deep inside a job.
"""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


USER_BEHAVIOR = _schema(("seq", LongType()), ("user_id", LongType()),
                        ("item_id", LongType()), ("category_id", IntegerType()),
                        ("behavior", StringType()), ("epoch_s", LongType()))

ACCESS_LOG = _schema(("seq", LongType()), ("server", StringType()),
                     ("line", StringType()))

AD_CLICKS = _schema(("seq", LongType()), ("user_id", LongType()),
                    ("ad_id", LongType()), ("province", StringType()),
                    ("city", StringType()), ("epoch_s", LongType()))

LOGIN_EVENTS = _schema(("seq", LongType()), ("user_id", LongType()),
                       ("ip", StringType()), ("event_type", StringType()),
                       ("epoch_s", LongType()))

ORDER_EVENTS = _schema(("seq", LongType()), ("order_id", LongType()),
                       ("event_type", StringType()), ("tx_id", StringType()),
                       ("epoch_s", LongType()))

APP_MARKETING = _schema(("seq", LongType()), ("user_id", StringType()),
                        ("behavior", StringType()), ("channel", StringType()),
                        ("epoch_ms", LongType()))

FEED_LINES = _schema(("seq", LongType()), ("topic", StringType()),
                     ("line", StringType()))

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "app_marketing": APP_MARKETING,
    "feed_lines": FEED_LINES,
}
