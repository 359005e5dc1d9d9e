"""The event wire format: build, encode and decode ``{tweet_hash, tweet, event_time}``.

Decoding never fails a job. Every record gets either decoded fields or a reject
reason, so one pass can feed both the event stream and the rejects table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstream.functions.text import clean_text, content_hash
from quillstream.functions.timefmt import parse_utc_time, utc_text
from quillstream.schemas import EVENT

_DECODE_SCHEMA = "array<struct<tweet_hash: string, tweet: string, event_time: string>>"


def build_event(line, ts) -> Column:
    """Raw line and its receive time → struct(tweet_hash, tweet, event_time)."""
    tweet = clean_text(line)
    return F.struct(
        content_hash(tweet).alias("tweet_hash"),
        tweet.alias("tweet"),
        utc_text(ts).alias("event_time"),
    )


def encode_event(event: Column) -> Column:
    """Event struct → UTF-8 JSON bytes with all three fields, nulls written as null."""
    return F.to_json(event, {"ignoreNullFields": "false"}).cast("binary")


def decode_events(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode a binary JSON ``value`` column.

    Adds ``tweet_hash``, ``tweet``, ``event_time`` (the decoded strings, a numeric hash taken
    as its text), ``event_ts`` (UTC instant) and ``reject_reason`` (null for a valid record).
    Extra JSON fields are ignored; whitespace and field order do not matter.
    """
    raw = F.col(value)
    text = raw.cast("string")
    staged = df.withColumns({
        "_utf8": F.is_valid_utf8(text),
        # Read as the only element of a list, so that text after the object is not passed over.
        "_json": F.from_json(F.concat(F.lit("["), text, F.lit("]")), _DECODE_SCHEMA, {"allowSingleQuotes": "false"}),
    })
    j = F.get("_json", F.lit(0))
    bad_json = j.isNull() | (F.size("_json") != 1)
    event_ts = parse_utc_time(j.getField("event_time"))
    reason = (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(bad_json, F.lit("bad_json"))
        .when(j.getField("tweet_hash").isNull(), F.lit("missing_hash"))
        .when(event_ts.isNull(), F.lit("bad_time"))
    )
    out = staged.withColumns({
        "tweet_hash": j.getField("tweet_hash"),
        "tweet": j.getField("tweet"),
        "event_time": j.getField("event_time"),
        "event_ts": event_ts,
        "reject_reason": reason,
    })
    return out.drop("_utf8", "_json")


def valid_events(df: DataFrame, value: str = "value") -> DataFrame:
    """Only the records that decode; adds the decoded columns."""
    return decode_events(df, value).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def with_reasons(decoded: DataFrame) -> DataFrame:
    """Of decoded topic records those that were rejected, with the first reason that applies and the raw bytes."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "timestamp", F.col("reject_reason").alias("reason"), "value")


def rejected_events(df: DataFrame) -> DataFrame:
    """Only the topic records that do not decode."""
    return with_reasons(decode_events(df))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _kind(schema: Column) -> Column:
    return (F.when(schema.isNull() | (schema == "VOID"), "null").when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean")
            .when(schema.startswith("ARRAY"), "array").when(schema.startswith("OBJECT"), "object").otherwise("number"))


def _departures(fields: Column) -> Column:
    declared = F.array(*[F.lit(f.name) for f in EVENT])
    seen = F.transform(fields, lambda x: F.struct(
        x["key"].alias("field"), _once(F.schema_of_variant(x["value"]), _kind).alias("type")))
    missing = F.transform(F.array_except(declared, F.transform(fields, lambda x: x["key"])),
                          lambda name: F.struct(name.alias("field"), F.lit("missing").alias("type")))
    return F.concat(F.filter(seen, lambda x: ~F.array_contains(declared, x["field"]) | (x["type"] != "string")), missing)


def undeclared_fields(value: str = "value") -> Column:
    """How a JSON object departs from the declared event: an array of ``field`` and ``type``, or null if
    ``value`` is no UTF-8 JSON object.

    It names top-level fields that are not declared, declared ones that are not text, with the type
    found, and declared ones that are ``missing``.
    """
    text = F.col(value).cast("string")
    # Read as the only element of a list, so that text after the object is not passed over.
    read = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))).cast("array<variant>")
    # Most records have the declared fields alone, which the schema tells without a look at each field.
    as_declared = f"OBJECT<{', '.join(sorted(f'{f.name}: STRING' for f in EVENT))}>"

    def found(only: Column) -> Column:
        return _once(F.schema_of_variant(only), lambda schema: F.when(
            schema == as_declared, F.array().cast("array<struct<field: string, type: string>>")).when(
            schema.startswith("OBJECT"), _once(F.map_entries(only.cast("map<string, variant>")), _departures)))

    return _once(read, lambda items: F.when(F.size(items) == 1, _once(F.get(items, F.lit(0)), found)))
