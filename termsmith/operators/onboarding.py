"""What a new or changed source lacks: registry prefixes for its URIs, and the format of its dates."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsmith.functions.dates import parse_date
from termsmith.functions.text import clean_cell
from termsmith.session import durable

DATE_ORDERS = [("%d", "%m", year) for year in ("%Y", "%y")] + [("%m", "%d", year) for year in ("%Y", "%y")] + [(year, "%m", "%d") for year in ("%Y", "%y")]
DATE_SEPARATORS = r"[-/.]"


def _prefixes(tag: Column) -> Column:
    """The proper leading parts of a URI that end in '/', '#' or '_', beyond its '://'."""
    scheme = F.position(F.lit("://"), tag)
    first = F.when(scheme > 0, scheme + 3).otherwise(1)
    ends = F.filter(F.sequence(F.lit(1), F.length(tag)), lambda i: (i >= first) & (i < F.length(tag)) & F.substring(tag, i, F.lit(1)).isin("/", "#", "_"))
    return F.transform(ends, lambda i: F.substring(tag, F.lit(1), i))


def registry_gaps(unresolved: DataFrame, share: float = 0.01) -> DataFrame:
    """The URI prefixes that would resolve at least ``share`` of all ``unresolved(source, semantic_tag)`` rows each.

    Longer prefixes come first, and a row that has one counts for no shorter one.  A prefix can only
    qualify when ``share`` of the rows have it at all; there are few of these, at most 1 / ``share`` for each depth.
    The rows are summed by the longest of them that they have, and the choice is made on these sums.
    """
    tags = durable(unresolved.groupBy("semantic_tag", "source").agg(F.count("*").alias("n")).withColumn("prefixes", _prefixes(F.col("semantic_tag"))))
    total = tags.agg(F.sum("n")).first()[0] or 0
    least = -(-Fraction(str(share)) * total // 1)
    frequent = durable(tags.select("n", F.explode("prefixes").alias("prefix")).groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= int(max(least, 1))))
    chosen = F.broadcast(frequent.select("prefix"))
    named = tags.select("semantic_tag", "source", "n", F.explode("prefixes").alias("prefix")).join(chosen, "prefix")
    longest = durable(named.groupBy("semantic_tag", "source", "n").agg(F.max_by("prefix", F.length("prefix")).alias("longest")))
    sums = {r.longest: r.n for r in longest.groupBy("longest").agg(F.sum("n").alias("n")).collect()}

    reported: dict[str, tuple[int, int]] = {}
    owner: dict[str, str] = {}  # longest frequent prefix -> the reported one that its rows count for
    for prefix in sorted((r.prefix for r in frequent.select("prefix").collect()), key=len, reverse=True):
        under = [x for x in sums if x.startswith(prefix)]
        own = [x for x in under if x not in owner]
        n = sum(sums[x] for x in own)
        if n >= max(least, 1):
            reported[prefix] = n, sum(sums[x] for x in under) - n
            owner |= dict.fromkeys(own, prefix)
    spark = unresolved.sparkSession
    owners = spark.createDataFrame(list(owner.items()), "longest string, uri_prefix string")
    below = spark.createDataFrame([(p, b) for p, (_, b) in reported.items()], "uri_prefix string, n_rows_below long")
    found = longest.join(F.broadcast(owners), "longest").groupBy("uri_prefix").agg(
        F.sum("n").alias("n_rows"), F.countDistinct("semantic_tag").alias("n_uris"), F.countDistinct("source").alias("n_sources")
    )
    return found.join(F.broadcast(below), "uri_prefix").select("uri_prefix", "n_rows", "n_uris", "n_sources", "n_rows_below")


def date_format_candidates(curations: DataFrame) -> DataFrame:
    """(source, date_format, n_matching, n_values): the date formats that fit most of the distinct dates of each source.

    A value has one separator and one kind of time, so it is read in the six orders of day, month and year only;
    its other half, the time, is checked apart.
    """
    values = curations.select("source", clean_cell("ANNOTATION_DATE").alias("value")).where("value <> ''").distinct()
    time = F.regexp_extract("value", r"(?U)\s+[^\s:]+:\S+\z", 0)
    parts = values.select("source", time.alias("time"), F.expr("substring(value, 1, length(value) - length(time))").alias("date"))
    separator = F.regexp_extract("date", DATE_SEPARATORS, 0)
    neutral = F.when(separator != "", F.replace("date", separator, F.lit("|")))
    timed = F.concat(F.lit("1|1|2000"), F.col("time"))
    suffix = F.when(F.col("time") == "", "")
    for layout in (" %H:%M", " %H:%M:%S"):
        suffix = suffix.when(parse_date(timed, f"%d|%m|%Y{layout}").isNotNull(), layout)
    orders = F.array(*(F.when(parse_date(F.col("neutral"), "|".join(order)).isNotNull(), F.lit("|".join(order))) for order in DATE_ORDERS))
    read = parts.withColumn("separator", separator).withColumn("neutral", neutral).withColumn("suffix", suffix)
    fits = F.when(F.col("suffix").isNotNull(), F.transform(F.array_compact(orders), lambda o: F.concat(F.replace(o, F.lit("|"), F.col("separator")), F.col("suffix"))))
    matched = read.select("source", F.explode_outer(fits).alias("date_format")).where("date_format IS NOT NULL")
    counts = matched.groupBy("source", "date_format").agg(F.count("*").alias("n_matching"))
    best = counts.withColumn("most", F.max("n_matching").over(Window.partitionBy("source"))).where("n_matching = most")
    totals = values.groupBy("source").agg(F.count("*").alias("n_values"))
    return totals.join(best, "source", "left").select("source", "date_format", F.coalesce("n_matching", F.lit(0)).cast("long").alias("n_matching"), "n_values")
