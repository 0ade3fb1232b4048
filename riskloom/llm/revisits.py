"""Not-modified captures resolved to the response they stand for.

A crawler that is told "304 Not Modified" stores no body. Such a revisit refers
to the latest earlier full response of the same page, if its validators still
hold, and may update some of that response's headers.

The as-of join sorts all captures by page and time over many partitions and
carries the last full response forward, within a partition by a window and from
one partition to the next by a table with one row per partition. A page with any
number of captures is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.stages import checkpoint

#: Headers that describe the stored body, which a 304 response must not change.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "trailer"]
#: Query parameters that track visitors and do not choose the page.
TRACKING = r"(utm_[a-z]+|ref|gclid|fbclid|sessionid)"


def canonical_url(url: Column | str) -> Column:
    """One spelling for the addresses of a page.

    Drops the scheme, a leading www or m, default ports, fragments, tracking
    parameters and trailing slashes, lower-cases the host and sorts parameters.
    """
    url = F.col(url) if isinstance(url, str) else url
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), "^(www|m)\\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit with the response it stands for.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``status`` and
    ``headers`` (map<string,string>). Status 304 marks a revisit and 200 a full
    response; others are ignored. Returns ``record_id``, ``url`` (canonical),
    ``fetched_at``, ``outcome``, ``response_id``, ``response_at`` and
    ``headers``. ``outcome`` is ``resolved``; ``changed`` if the revisit names an
    ETag, or without one a Last-Modified date, other than the response's; or
    ``no response`` if no full response is earlier. Only resolved revisits get
    headers: the response's, updated by the revisit's except for those that
    describe the body. Of two responses at one time the larger ``record_id``
    counts as later, and a revisit never refers to a response at its own time.
    Captures without url or time cannot be placed: revisits among them have
    ``no response``. Repeated captures are kept. Header names are lower-cased,
    and different values of names that then agree are joined by ", ".
    """
    given = F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    keys = F.array_distinct(F.transform(given, lambda header: F.lower(header["key"])))
    names = F.map_from_arrays(keys, F.transform(keys, lambda key: _joined(F.transform(
        F.filter(given, lambda header: (F.lower(header["key"]) == key) & header["value"].isNotNull()), lambda header: header["value"]))))
    rows = captures.where("status in (200, 304)").select(
        "record_id", canonical_url("url").alias("url"), "fetched_at", "status", names.alias("headers"))
    placed = F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    order = ["url", "fetched_at", "late", "record_id"]
    # At one time, revisits sort before full responses, so they never see them.
    table = (rows.where(placed).withColumn("late", F.col("status") == 200)
             .repartitionByRange(*order))
    table = checkpoint(table).withColumn("part", F.spark_partition_id())
    full = F.when(F.col("late"), F.struct(*order, "headers"))
    own = Window.partitionBy("part", "url").orderBy("fetched_at", "late", "record_id")
    table = table.withColumn("here", F.last(full, ignorenulls=True).over(own))
    ends = table.groupBy("part").agg(F.max_by(F.struct(*order, "headers"), F.when(F.col("late"), F.struct(*order))).alias("end"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("part", F.last("end", ignorenulls=True).over(before).alias("carried"))
    found = (table.where("not late").join(ends, "part")
             .withColumn("found", F.coalesce("here", F.when(F.col("carried.url") == F.col("url"), F.col("carried"))))
             .select("record_id", "url", "fetched_at", "headers", "found"))
    lost = rows.where(~placed & (F.col("status") == 304)).select(
        "record_id", "url", "fetched_at", "headers", F.lit(None).cast(found.schema["found"].dataType).alias("found"))
    return found.unionAll(lost).select(
        "record_id", "url", "fetched_at", _outcome().alias("outcome"), F.col("found.record_id").alias("response_id"),
        F.col("found.fetched_at").alias("response_at"),
        F.when(_outcome() == "resolved", _merged(F.col("found.headers"), F.col("headers"))).alias("headers"))


def _joined(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(F.array_distinct(values)), ", "))


def _outcome() -> Column:
    def changed(name: str) -> Column:
        return F.col("headers")[name] != F.coalesce(F.col("found.headers")[name], F.lit(""))

    tag = F.col("headers")["etag"].isNotNull()
    return (F.when(F.col("found").isNull(), "no response")
            .when(F.when(tag, changed("etag")).otherwise(F.coalesce(changed("last-modified"), F.lit(False))), "changed")
            .otherwise("resolved"))


def _merged(stored: Column, update: Column) -> Column:
    update = F.map_filter(update, lambda name, value: ~name.isin(BODY_HEADERS) & value.isNotNull())
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name))
    return F.map_concat(kept, update)
