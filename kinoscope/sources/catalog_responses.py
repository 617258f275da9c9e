"""Landed catalog-search responses: unwrap listings, find failed responses.

A response is one page of up to 150 results of a configured search, landed as
``response_id, source_rank, fetched_at, page_offset, status, body``.  The body
is the service envelope ``{"err": ..., "result": {"results": [...]}}``.

Bodies are parsed once into Spark's ``VARIANT`` type, which keeps the JSON value
types: the envelope's ``err`` counts as an error only when it is a non-empty
value (``false``, ``0``, ``""``, ``[]`` and ``{}`` are empty, the text
``"false"`` is not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope import schemas
from kinoscope.functions.text import begins_json
from kinoscope.session import materialize

_ITEMS = f"array<struct<{schemas.CATALOG_ITEM.replace(' STRING', ': STRING')}>>"

LISTING_COLUMNS = [
    "response_id", "source_rank", "fetched_at", "pos", "list_pos",
    "title", "channel", "topic", "timestamp", "duration", "url_website",
]


def _envelope(body: Column) -> Column:
    return F.try_parse_json(body)


def _is_object(body: Column, parsed: Column) -> Column:
    return parsed.isNotNull() & begins_json(body, "{")


def _err_is_set(err: Column) -> Column:
    kind = F.schema_of_variant(err)
    text = F.to_json(err)
    return (F.when(err.isNull() | F.is_variant_null(err), F.lit(False))
            .when(kind == "BOOLEAN", text == "true")
            .when(kind == "STRING", F.try_variant_get(err, "$", "string") != "")
            .when(kind.startswith("ARRAY"), text != "[]")
            .when(kind.startswith("OBJECT"), text != "{}")
            .otherwise(F.coalesce(F.try_variant_get(err, "$", "double") != 0, F.lit(True))))


def _err_text(err: Column) -> Column:
    return F.when(F.schema_of_variant(err) == "STRING", F.try_variant_get(err, "$", "string")) \
        .otherwise(F.to_json(err))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``_env`` (parsed envelope), ``reason`` (null when the response is usable) and ``err``."""
    parsed = responses.withColumn("_env", _envelope(F.col("body")))
    parsed = parsed.withColumn("_err", F.try_variant_get(F.col("_env"), "$.err", "variant"))
    reason = (F.when(F.col("status") >= 400, F.lit("http_error"))
              .when(~_is_object(F.col("body"), F.col("_env")), F.lit("bad_body"))
              .when(_err_is_set(F.col("_err")), F.lit("api_error")))
    return (parsed.withColumn("reason", reason)
            .withColumn("err", F.when(F.col("reason") == "api_error", _err_text(F.col("_err"))))
            .drop("_err"))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that failed: ``http_error``, ``bad_body`` or ``api_error``, first that applies."""
    return _failed(classify_responses(responses))


def _failed(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNotNull())
            .select("response_id", "source_rank", "status", "reason", "err"))


def scan_listings(responses: DataFrame) -> DataFrame:
    """One row per element of ``result.results`` of every usable response, in array order.

    ``pos`` is the 0-based index, ``list_pos = page_offset + pos``.  Text stays as
    landed; numbers that are absent or not numeric become null.  A missing
    ``result`` or ``results`` level gives no rows.
    """
    return _listings(classify_responses(responses))


def _listings(classified: DataFrame) -> DataFrame:
    ok = classified.filter(F.col("reason").isNull())
    items = F.try_variant_get(F.col("_env"), "$.result.results", _ITEMS)
    exploded = ok.select("response_id", "source_rank", "fetched_at", "page_offset",
                         F.posexplode(items).alias("pos", "item"))
    return exploded.select(
        "response_id", "source_rank", "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).cast("int").alias("list_pos"),
        F.col("item.title").alias("title"),
        F.col("item.channel").alias("channel"),
        F.col("item.topic").alias("topic"),
        F.col("item.timestamp").try_cast("long").alias("timestamp"),
        F.col("item.duration").try_cast("long").alias("duration"),
        F.col("item.url_website").alias("url_website"),
    )


def strict_check(failed: DataFrame) -> None:
    """Raise naming the first failed response (by ``response_id``) when any exists."""
    first = failed.orderBy("response_id").select("response_id", "reason").limit(1).collect()
    if first:
        raise RuntimeError(
            f"catalog response {first[0]['response_id']} failed: {first[0]['reason']}")


def ingest_catalog_responses(responses: DataFrame, listings_path: str | None = None,
                             quarantine_path: str | None = None, strict: bool = False,
                             mode: str = "append") -> DataFrame:
    """Land responses as a listings table and quarantine failed ones.

    Writes the listings (without ``fetched_at``) to ``listings_path`` and failed
    responses with their reason to ``quarantine_path`` when given.  In strict
    mode any failed response fails the job before anything is written.
    """
    classified = classify_responses(responses).drop("body")
    if quarantine_path or listings_path or strict:
        classified = materialize(classified)  # both tables come from one parse
    failed = _failed(classified)
    if strict:
        strict_check(failed)
    listings = _listings(classified).drop("fetched_at")
    if quarantine_path:
        failed.write.mode(mode).parquet(quarantine_path)
    if listings_path:
        listings.write.mode(mode).parquet(listings_path)
    return listings
