"""Web captures against dated block lists, as they stood when each page was fetched.

A list is a log of names that were added or removed on a day. The log becomes intervals
in which a name was listed; an as-of join then asks, for each address and day, which
intervals hold. Addresses fetched many times a day are asked once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import among, free_name

#: An address: scheme, perhaps a user, the host, perhaps a port, then the path.
ADDRESS = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def host(url: Column) -> Column:
    """The host in lower case without a final dot; null if the text is no address."""
    found = F.lower(F.rtrim(F.regexp_extract(url, ADDRESS, 1), F.lit(".")))
    return F.when(found != "", found)


def intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``name``, ``since`` and ``until`` (exclusive, null while it lasts).

    ``entries`` has ``list``, ``name``, ``day`` and ``listed``: true for an addition, false
    for a removal. Of several entries of one day, an addition wins. Entries with a null
    say nothing.
    """
    days = entries.where("list is not null and name is not null and day is not null and listed is not null")
    days = days.groupBy("list", F.lower("name").alias("name"), "day").agg(F.bool_or("listed").alias("listed"))
    own = Window.partitionBy("list", "name").orderBy("day")
    return days.withColumn("until", F.lead("day").over(own)).where("listed").select("list", "name", F.col("day").alias("since"), "until")


def listed_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """Every capture with ``lists``, those that named it when it was fetched, and ``blocked``.

    A name is a domain, which covers all below it, or a host with a path, which covers
    that page. Entries hold from the start of their day. Captures without a usable address
    or time are on no list. Repeated rows and all columns stay; names that start with
    ``_`` are taken. A result whose name ``captures`` already uses gets ``_new`` behind it.
    """
    url = F.col(url_column)
    rows = captures.withColumn("_host", host(url)).withColumn("_path", F.regexp_extract(url, ADDRESS, 2)).withColumn("_day", F.to_date(time_column))
    addresses = rows.where("_host is not null and _day is not null").select("_host", "_path", "_day").distinct()
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    page = F.when(F.col("_path") != "", F.array(F.concat("_host", F.lower("_path")))).otherwise(F.array().cast("array<string>"))
    held = intervals(entries)
    # Most names are on no list, above all the top-level domains that many addresses share.
    named = among(addresses.withColumn("name", F.explode(F.concat(domains, page))), held, "name")
    asked = named.select("name", "_day").distinct()
    active = asked.join(held, (asked["name"] == held["name"]) & (F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))).select(asked["name"], "_day", "list")
    found = named.join(active, ["name", "_day"]).groupBy("_host", "_path", "_day").agg(F.sort_array(F.collect_set("list")).alias("_lists"))
    lists = F.coalesce("_lists", F.array().cast("array<string>"))
    return rows.join(found, ["_host", "_path", "_day"], "left").select(
        *captures.columns, lists.alias(free_name(captures, "lists")), (F.size(lists) > 0).alias(free_name(captures, "blocked")))
