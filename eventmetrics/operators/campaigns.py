"""Orders credited to the campaign that first brought their user."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmetrics.functions.columns import arm_label
from eventmetrics.functions.properties import properties_struct
from eventmetrics.functions.sqltext import with_views
from eventmetrics.operators.staging import ORDER_FACTS_SQL, STAGE_EVENTS_SQL
from eventmetrics.schemas import MONEY_SUM

_UTM = ("utm_source", "utm_campaign")


@F.pandas_udf(T.StringType())
def _composed_lower(texts: pd.Series) -> pd.Series:
    """Lower-case text whose letters and accents are composed."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).lower())


def _typed(text: Column) -> Column:
    """Text without outer white space and with single blanks; NULL for none."""
    return F.nullif(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit(""))


def first_touch_by_campaign(events: DataFrame, campaign_opens: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per arm, source and campaign of the user's first tagged app open.

    Orders before it, and those of users without one, are credited to no campaign. Spellings of a
    campaign that differ in case, white space or composed letters are one. That is settled last, on the
    few spellings that earned orders: a user has one first touch, so sums over spellings add up.
    """
    tags = F.from_json("properties", properties_struct(_UTM))
    opens = [df.where("event_name = 'app_open'").select("user_id", "event_ts", "event_id", *[_typed(tags[c]).alias(c) for c in _UTM]) for df in (events, campaign_opens)]
    touch = opens[0].unionByName(opens[1]).where("utm_source is not null or utm_campaign is not null").groupBy("user_id").agg(
        F.min(F.struct("event_ts", "event_id", *_UTM)).alias("touch"))
    credited = F.col("order_ts") >= F.col("touch.event_ts")
    found = orders.join(touch, "user_id", "left").select("user_id", "revenue", arm_label("variant").alias("variant"), *[F.when(credited, F.col(f"touch.{c}")).alias(c) for c in _UTM])
    users = found.groupBy("variant", "user_id", *_UTM).agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    spelled = users.groupBy("variant", *_UTM).agg(F.count("*").alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return spelled.groupBy("variant", *[_composed_lower(c).alias(c) for c in _UTM]).agg(
        F.sum("buyers").alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


_CLEAN = "nullif(lower(nfc_normalize(trim(regexp_replace(json_extract_string(properties, '$.{0}'), '\\s+', ' ', 'g')))), '') AS {0}"
FIRST_TOUCH_BY_CAMPAIGN_SQL = with_views([("stage_events", STAGE_EVENTS_SQL), ("order_facts", ORDER_FACTS_SQL)], f"""
WITH o AS (SELECT user_id, event_ts, event_id, {_CLEAN.format('utm_source')}, {_CLEAN.format('utm_campaign')}
           FROM (SELECT user_id, event_ts, event_id, event_name, properties FROM event_store
                 UNION ALL SELECT user_id, event_ts, event_id, event_name, properties FROM campaign_opens) WHERE event_name = 'app_open'),
t AS (SELECT * FROM o WHERE utm_source IS NOT NULL OR utm_campaign IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1)
SELECT coalesce(f.variant, 'unknown') AS variant, t.utm_source, t.utm_campaign, count(DISTINCT f.user_id) AS buyers, count(*) AS orders,
       CAST(sum(f.revenue) AS DECIMAL(28,4)) AS revenue
FROM order_facts f LEFT JOIN t ON t.user_id = f.user_id AND t.event_ts <= f.order_ts GROUP BY 1, 2, 3
""")
