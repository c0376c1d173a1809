"""Give "not modified" captures of a web crawl the content they stand for.

A crawler that revisits an unchanged page stores only a short record. Its content
is that of the latest earlier full response for the same page, provided that the
page's validators agree.

Input columns: ``capture_id`` (unique; rows that repeat one count once), ``url``,
``fetched_at``, ``revisit`` (boolean), ``headers`` (a map; names in lower case) and
``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "not modified" answer may replace in the stored response.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]

# Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?"

PERIOD = 3600  # seconds of captures that are ordered within one task


def canonical_url(url: Column) -> Column:
    """The page that a URL names: host in lower case, no scheme, default port, fragment,
    tracking parameters or final slash, other parameters in order."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    plain = F.regexp_replace(plain, "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, "^[^/?]*", 0)), ":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, "^[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$"))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(asked), "&"))).otherwise(""))


def latest_full(captures: DataFrame) -> DataFrame:
    """For each revisit the latest full response of its page that is strictly earlier:
    ``capture_id, source_id`` (NULL if none).

    Captures are ordered within periods, and only the last response of each period
    is carried to later ones, so that a page with very many captures is shared out."""
    slim = captures.select(
        "capture_id",
        "fetched_at",
        "revisit",
        canonical_url(F.col("url")).alias("page"),
        F.floor(F.unix_timestamp(F.col("fetched_at").cast("timestamp")) / PERIOD).alias("period"),
        F.when(~F.col("revisit"), F.struct("fetched_at", "capture_id")).alias("full"),
    )
    # At equal times revisits come first: a response isn't earlier than them.
    within = Window.partitionBy("page", "period").orderBy("fetched_at", F.desc("revisit"), "capture_id")
    near = slim.withColumn("near", F.last("full", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    periods = slim.groupBy("page", "period").agg(F.max("full").alias("full"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("page", "period", F.last("full", ignorenulls=True).over(before).alias("carried"))
    return (
        near.filter("revisit")
        .join(carried, ["page", "period"], "left")
        .select("capture_id", F.coalesce("near.capture_id", "carried.capture_id").alias("source_id"))
    )


def validators_agree(new: Column, old: Column) -> Column:
    """Entity tags decide if both have one (weak ones count as equal), else the dates of
    the last change; NULL when neither can be compared."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.try_element_at(headers, F.lit("etag")), "^W/", "")

    def date(headers: Column) -> Column:
        return F.try_element_at(headers, F.lit("last-modified"))

    return F.coalesce(tag(new) == tag(old), date(new) == date(old))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``capture_id, url, fetched_at, source_id, outcome, headers, body``.

    ``outcome`` is ``resolved``, ``unverified`` (no validator to compare; content is still
    given), ``changed`` (validators differ) or ``missing`` (no earlier response); the
    last two keep their own headers and have no body. Captures without an id, a URL or
    a time take no part."""
    usable = captures.select("capture_id", "url", "fetched_at", F.coalesce("revisit", F.lit(False)).alias("revisit"), "headers", "body")
    usable = usable.dropna(subset=["capture_id", "url", "fetched_at"])
    revisits = usable.filter("revisit").drop("body", "revisit").dropDuplicates(["capture_id"])
    found = latest_full(usable).dropDuplicates(["capture_id"])
    stored = (
        usable.filter("NOT revisit")
        .select(F.col("capture_id").alias("source_id"), F.col("headers").alias("stored"), "body")
        .dropDuplicates(["source_id"])
    )
    empty = F.create_map().cast("map<string,string>")
    new, old = F.coalesce("headers", empty), F.coalesce("stored", empty)
    agree = validators_agree(new, old)
    outcome = (
        F.when(F.col("source_id").isNull(), "missing").when(agree, "resolved").when(agree.isNull(), "unverified").otherwise("changed")
    )
    given = F.col("outcome").isin("resolved", "unverified")
    update = F.map_filter(new, lambda k, v: k.isin(PERMITTED))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(update, k)), update)
    return (
        revisits.join(found, "capture_id")
        .join(stored, "source_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "capture_id",
            "url",
            "fetched_at",
            "source_id",
            "outcome",
            F.when(given, merged).otherwise(F.col("headers")).alias("headers"),
            F.when(given, F.col("body")).alias("body"),
        )
    )
