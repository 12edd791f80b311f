"""Judge web captures by the block list as it stood when each page was fetched.

A list is kept as dated changes: an entry (a domain, or a domain with a path) is added on one
day and may be removed on another. Changes become validity intervals, and every capture is
joined to the interval of its domain, a parent domain or a path prefix that was in force at
its fetch time. So a page stays if its site was listed only later, or was cleared before.

Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals are cut at month borders, so that a capture meets only those of its own month.
PERIOD = "month"


def list_intervals(changes: DataFrame) -> DataFrame:
    """(``entry``, ``category``, ``valid_from``, ``valid_to``): when each entry was listed in each category.

    ``changes`` has ``entry``, ``category``, ``action`` ('add' or 'remove') and ``changed_at``.
    An interval lasts from an addition up to, but not including, the next removal, or without
    end (null). Of changes at the same moment a removal counts last; repeated additions
    extend an interval, and a removal without an addition in its category has no effect. Entries are compared
    in lower case, without scheme, ``www.`` and closing slash. Rows with a null entry, action
    or time don't count. One entry's changes are sorted in one task: they are few, since people make them."""
    entry = F.regexp_replace(F.lower(F.trim("entry")), "^[a-z]+://|/+$", "")
    entry = F.regexp_replace(entry, "^www[.]", "")
    known = changes.select(entry.alias("entry"), "category", F.lower("action").alias("action"), F.col("changed_at").cast("timestamp").alias("valid_from"))
    known = known.filter("entry <> '' and action in ('add', 'remove') and valid_from is not null")
    at = known.groupBy("entry", "category", "valid_from").agg(F.max("action").alias("action"))  # 'remove' > 'add'
    order = Window.partitionBy("entry", "category").orderBy("valid_from")
    turns = at.withColumn("before", F.lag("action", 1, "remove").over(order)).filter("action <> before")
    return turns.withColumn("valid_to", F.lead("valid_from").over(order)).filter("action = 'add'").select("entry", "category", "valid_from", "valid_to")


def url_keys(url: str, levels: int) -> Column:
    """The entries that a URL can match, as an array from the most specific down:
    its path prefixes of up to ``levels`` steps, its domain, then the parent domains."""
    bare = F.regexp_replace(F.lower(F.trim(url)), "^[a-z]+://|[?#].*$", "")
    bare = F.regexp_replace(bare, "^[^/@]*@", "")
    host = F.regexp_replace(F.regexp_extract(bare, "^([^/:]*)", 1), "^www[.]|[.]$", "")
    steps = F.filter(F.split(F.regexp_extract(bare, "^[^/]*/(.*)$", 1), "/"), lambda x: x != "")
    labels = F.split(host, "[.]")
    paths = F.transform(F.sequence(F.least(F.size(steps), F.lit(levels)), F.lit(0), F.lit(-1)), lambda n: F.concat_ws("/", host, F.slice(steps, 1, n)))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.concat(paths, parents)))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (``url``, ``fetched_at``) with ``listed_entry``, ``listed_category``,
    ``listed_since`` and ``blocked``: the most specific entry in force at the fetch time, with the first by name of its categories.

    Every row stays. Without a URL, a fetch time or a match, ``blocked`` is false and the
    others are null; repeated rows are judged alike; input columns named like the new ones
    are replaced. A URL and time that many captures share are judged once."""
    new = ["listed_entry", "listed_category", "listed_since", "blocked"]
    captures = captures.select(*(c for c in captures.columns if c.lower() not in new))
    moment = F.col("fetched_at").cast("timestamp")
    visits = captures.select(F.col("url").alias("url_"), moment.alias("at_")).filter("url_ is not null and at_ is not null").distinct()
    span = visits.agg(F.min("at_"), F.max("at_")).first()
    intervals = list_intervals(changes)
    deepest = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    if span[0] is not None:
        last = F.least(F.coalesce("valid_to", F.lit(span[1])), F.lit(span[1]))
        first = F.greatest("valid_from", F.lit(span[0]))
        intervals = intervals.filter(first <= last).withColumn("period", F.explode(F.sequence(F.trunc(first, PERIOD), F.trunc(last, PERIOD), F.expr("interval 1 month"))))
    else:
        intervals = intervals.withColumn("period", F.current_date()).filter("false")
    keys = visits.select("url_", "at_", F.trunc("at_", PERIOD).alias("period"), F.posexplode(url_keys("url_", deepest)).alias("rank", "entry"))
    inside = (F.col("at_") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at_") < F.col("valid_to")))
    hits = keys.join(intervals, ["entry", "period"]).filter(inside)
    hits = hits.groupBy("url_", "at_").agg(F.min(F.struct("rank", "entry", "category", "valid_from")).alias("hit"))
    # a struct keeps the captures' columns apart from the names used here
    rows = captures.select(F.struct("*").alias("row_"))
    same = (F.col("row_.url") == F.col("url_")) & (F.col("row_.fetched_at").cast("timestamp") == F.col("at_"))
    found = rows.join(hits, same, "left")
    return found.select(
        "row_.*",
        F.col("hit.entry").alias("listed_entry"),
        F.col("hit.category").alias("listed_category"),
        F.col("hit.valid_from").alias("listed_since"),
        F.col("hit").isNotNull().alias("blocked"),
    )
