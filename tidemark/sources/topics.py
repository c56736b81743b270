"""Keyed topic records: reading one topic, decoding JSON payloads, encoding trades.

Payloads are UTF-8 JSON with camelCase field names and no embedded schema.
Every decoder applies an explicit schema with ``from_json``; unknown fields
are ignored, missing numbers and flags take their defaults, and a payload
that is not a JSON object goes to a quarantine output with its topic,
partition and offset instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalar import utc_wall_clock

# Time format of a trade's transactionTimestamp field (English month, 12-hour clock).
TRADE_TIME_FORMAT = "MMM d, yyyy, h:mm:ss a"
# Time format of imported database rows: milliseconds and a 'Z' or +hhmm/-hhmm offset.
IMPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

TRADE_PAYLOAD = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("shares", T.IntegerType()),
    T.StructField("sharePrice", T.DoubleType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("purchase", T.BooleanType()),
    T.StructField("transactionTimestamp", T.StringType()),
])

_DATE = T.StructType([T.StructField(n, T.IntegerType()) for n in ("year", "month", "day")])
_TIME = T.StructType([T.StructField(n, T.IntegerType()) for n in ("hour", "minute", "second", "nano")])

PURCHASE_PAYLOAD = T.StructType([
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("creditCardNumber", T.StringType()),
    T.StructField("itemPurchased", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("employeeId", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("purchaseDate", T.StructType([T.StructField("date", _DATE), T.StructField("time", _TIME)])),
    T.StructField("zipCode", T.StringType()),
    T.StructField("storeId", T.StringType()),
])

CLICK_PAYLOAD = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("clickInstance", T.StructType([T.StructField("seconds", T.LongType()),
                                                 T.StructField("nanos", T.LongType())])),
    T.StructField("pageLink", T.StringType()),
])

TICKER_PAYLOAD = T.StructType([T.StructField("price", T.DoubleType()), T.StructField("symbol", T.StringType())])

SHARE_VOLUME_PAYLOAD = T.StructType([
    T.StructField("industry", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("volume", T.LongType()),
])

IMPORTED_TRADE_PAYLOAD = T.StructType([T.StructField("transactionTimestamp", T.StringType())])

# What the two time formats look like; the parser alone would take looser texts.
TRADE_TIME_SHAPE = r"^[A-Z][a-z]{2} [1-9]\d?, \d{4}, (1[0-2]|[1-9]):\d{2}:\d{2} [AP]M$"
IMPORT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{4})$"

QUARANTINE_COLUMNS = ["seq", "topic", "partition_id", "rec_offset", "rec_value"]

# JSON written by the jobs states instants in UTC, whatever the session's zone.
JSON_UTC = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def topic(records: DataFrame, name: str) -> DataFrame:
    """The records of one topic (exact, case-sensitive name)."""
    return records.where(F.col("topic") == F.lit(name))


def is_json_object(value: str | Column) -> Column:
    """True when the whole text is one JSON object; false for empty text, arrays and scalars.

    Spark's parsers stop at the end of the first value. Inside brackets, and inside an
    object, text after it breaks the parse, so trailing text and second objects are refused.
    """
    v = F.col(value) if isinstance(value, str) else value
    listed = F.concat(F.lit("["), v, F.lit("]"))
    return (F.json_object_keys(v).isNotNull() & F.coalesce(F.json_array_length(listed) == 1, F.lit(False))
            & F.try_parse_json(listed).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"w":'), v, F.lit("}"))).isNotNull())


def _split(records: DataFrame, good: Column) -> tuple[DataFrame, DataFrame]:
    """Split non-null payloads into (decodable, quarantined) by the ``good`` predicate."""
    present = records.where(F.col("rec_value").isNotNull())
    flagged = present.withColumn("_good", F.coalesce(good, F.lit(False)))
    return (flagged.where("_good").drop("_good"),
            flagged.where(~F.col("_good")).select(*QUARANTINE_COLUMNS))


def parse_trade_time(text: str | Column) -> Column:
    """Read ``Jun 2, 2025, 1:05:09 PM`` as a UTC time; null when the text does not match."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(TRADE_TIME_SHAPE),
                  F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(TRADE_TIME_FORMAT + " Z")))


def format_trade_time(ts: str | Column) -> Column:
    """Write an instant's UTC time as ``Jun 2, 2025, 1:05:09 PM``."""
    return F.date_format(utc_wall_clock(ts), TRADE_TIME_FORMAT)


def decode_trades(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode stock-transaction payloads into trade rows and a quarantine.

    A payload is rejected when it is not a JSON object or when its
    transactionTimestamp is present but unreadable.
    """
    parsed = records.withColumn("_p", F.from_json("rec_value", TRADE_PAYLOAD))
    ts_text = F.col("_p.transactionTimestamp")
    good = is_json_object("rec_value") & (ts_text.isNull() | parse_trade_time(ts_text).isNotNull())
    ok, rejected = _split(parsed, good)
    trades = ok.select(
        "seq", "rec_key",
        F.col("_p.symbol").alias("symbol"), F.col("_p.sector").alias("sector"),
        F.col("_p.industry").alias("industry"),
        F.coalesce(F.col("_p.shares"), F.lit(0)).alias("shares"),
        F.coalesce(F.col("_p.sharePrice"), F.lit(0.0)).alias("share_price"),
        F.col("_p.customerId").alias("customer_id"),
        F.coalesce(F.col("_p.purchase"), F.lit(False)).alias("is_purchase"),
        parse_trade_time(ts_text).alias("ts"))
    return trades, rejected


def _purchase_time(p: Column) -> Column:
    d, t = p["purchaseDate"]["date"], p["purchaseDate"]["time"]
    parts = [d["year"], d["month"], d["day"], t["hour"], t["minute"], t["second"], t["nano"]]
    complete = parts[0].isNotNull()
    for part in parts[1:]:
        complete = complete & part.isNotNull()
    seconds = (t["second"].cast("decimal(16,6)")
               + F.floor(t["nano"] / F.lit(1000)).cast("decimal(16,6)") / F.lit(1_000_000))
    made = F.try_make_timestamp_ntz(d["year"], d["month"], d["day"], t["hour"], t["minute"], seconds)
    return F.when(complete, made)


def decode_purchases(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode purchase payloads, with their nested date and time objects, into purchase rows."""
    parsed = records.withColumn("_p", F.from_json("rec_value", PURCHASE_PAYLOAD))
    ok, rejected = _split(parsed, is_json_object("rec_value"))
    p = F.col("_p")
    purchases = ok.select(
        "seq",
        p["firstName"].alias("first_name"), p["lastName"].alias("last_name"),
        p["customerId"].alias("customer_id"), p["creditCardNumber"].alias("card_number"),
        p["itemPurchased"].alias("item"), p["department"].alias("department"),
        p["employeeId"].alias("employee_id"),
        F.coalesce(p["quantity"], F.lit(0)).alias("quantity"),
        F.coalesce(p["price"], F.lit(0.0)).alias("price"),
        _purchase_time(p).alias("ts"),
        p["zipCode"].alias("zip_code"), p["storeId"].alias("store_id"))
    return purchases, rejected


def decode_clicks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode click payloads; the click time is epoch seconds plus nanoseconds, cut to microseconds."""
    parsed = records.withColumn("_p", F.from_json("rec_value", CLICK_PAYLOAD))
    ok, rejected = _split(parsed, is_json_object("rec_value"))
    inst = F.col("_p.clickInstance")
    micros = (F.coalesce(inst["seconds"], F.lit(0)) * F.lit(1_000_000)
              + F.floor(F.coalesce(inst["nanos"], F.lit(0)) / F.lit(1000)))
    clicks = ok.select("seq", "rec_key", F.col("_p.symbol").alias("symbol"),
                       F.when(inst.isNotNull(), F.timestamp_micros(micros.cast("long"))).alias("ts"),
                       F.col("_p.pageLink").alias("page_link"))
    return clicks, rejected


def parse_import_time(text: str | Column) -> Column:
    """Read ``2025-06-02T10:00:00.000-0400`` (or a 'Z' offset) as an instant; null when unreadable."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(IMPORT_TIME_SHAPE), F.try_to_timestamp(t, F.lit(IMPORT_TIME_FORMAT)))


def import_timestamps(records: DataFrame) -> DataFrame:
    """The transactionTimestamp text of each imported record and the instant it denotes."""
    text = F.when(is_json_object("rec_value"),
                  F.from_json("rec_value", IMPORTED_TRADE_PAYLOAD)["transactionTimestamp"])
    return (records.select("seq", text.alias("ts_text"))
            .withColumn("ts", parse_import_time("ts_text")))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Encode trades as keyed JSON records, keyed by symbol; null fields are left out."""
    payload = F.struct(
        F.col("symbol").alias("symbol"), F.col("sector").alias("sector"),
        F.col("industry").alias("industry"), F.col("shares").alias("shares"),
        F.col("share_price").alias("sharePrice"), F.col("customer_id").alias("customerId"),
        F.col("is_purchase").alias("purchase"),
        format_trade_time("ts").alias("transactionTimestamp"))
    return trades.select("seq", F.col("symbol").alias("rec_key"), F.to_json(payload).alias("rec_value"))


def latest_by_key(records: DataFrame, key: str, order: str, value_cols: list[str]) -> DataFrame:
    """Read a keyed stream as a table: the record with the highest ``order`` per key wins.

    Picking the latest comes first and removing deletions (a null in the first
    value column) second, so a deleted key never falls back to an older value.
    The aggregate is partial, so a hot key costs one row per task in the shuffle.
    """
    latest = (records.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols], F.col(order).alias("_order")),
                            order).alias("_latest")))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols],
                         F.col("_latest._order").alias(order))


def rekey(df: DataFrame, key: Column, name: str = "rec_key") -> DataFrame:
    """Give each record a new key derived from its values (symbol, customer, a composite...)."""
    return df.withColumn(name, key.cast("string"))


def as_topic_records(df: DataFrame, topic_name: str, key: Column, seq_col: str = "seq",
                     value_cols: list[str] | None = None) -> DataFrame:
    """Shape rows as keyed topic records: the key as text and the row (or ``value_cols``) as JSON."""
    cols = value_cols or [c for c in df.columns if c != seq_col]
    return df.select(F.col(seq_col).alias("seq"), F.lit(topic_name).alias("topic"),
                     key.cast("string").alias("rec_key"), F.to_json(F.struct(*cols), JSON_UTC).alias("rec_value"))


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append keyed records to a topic folder (Parquet, one sub-folder per topic)."""
    records.write.mode(mode).partitionBy("topic").parquet(path)


def write_topic_stream(records: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append a stream of keyed records to a topic folder; the file sink's log makes it exactly once."""
    writer = (records.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("topic").outputMode("append"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def record_event_time(records: DataFrame, trade_topic: str = "stock-transactions") -> DataFrame:
    """Give each raw record an event time and say where it came from: a trade's payload
    time when readable, else the broker record time, else the time the job read it."""
    payload = F.when((F.col("topic") == F.lit(trade_topic)) & is_json_object("rec_value"),
                     parse_trade_time(F.from_json("rec_value", TRADE_PAYLOAD)["transactionTimestamp"]))
    event = F.coalesce(payload, F.col("rec_ts"), F.current_timestamp())
    source = (F.when(payload.isNotNull(), F.lit("payload"))
              .when(F.col("rec_ts").isNotNull(), F.lit("record")).otherwise(F.lit("ingest")))
    return records.withColumn("event_ts", event).withColumn("time_source", source)
