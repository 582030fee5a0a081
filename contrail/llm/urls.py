"""Filtering of pages by a list of blocked and allowed parts of the web."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # most 64-bit blocks of a Bloom filter: 8 MB, enough for about 6 million entries
FILL = 6  # entries for each block
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _block(entry: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(words)).cast("int")


def _bits(entry: Column) -> Column:
    """Four bits of a block's 64."""
    drawn = F.xxhash64(entry, F.lit(1))
    places = [F.shiftright(drawn, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(4)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places])


def _filter(entries: DataFrame, entry: Column, most_words: int) -> Callable[[Column], Column]:
    """A blocked Bloom filter that grows with its entries, held as one array; tests whether a value may be one."""
    count, words = entries.count(), 1
    while words < most_words and FILL * words < count:
        words *= 2
    blocks = entries.groupBy(_block(entry, words).alias("block")).agg(F.bit_or(_bits(entry)).alias("bits"))
    filled = entries.sparkSession.range(words).select(F.col("id").cast("int").alias("block")).join(blocks, "block", "left")
    bloom = filled.select(F.sort_array(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))["bits"]).scalar()

    def may_hold(value: Column) -> Column:
        return F.get(bloom, _block(value, words)).bitwiseAND(_bits(value)) == _bits(value)

    return may_hold


def judge(pages: DataFrame, listed: DataFrame, default: str = "allow", filter_words: int = FILTER_WORDS) -> DataFrame:
    """Add host, path, rule and verdict to pages by the listed entry that fits their url best.

    `listed` has host, path and verdict ("block" or "allow"). An entry fits
    its host and all subdomains where the url's path starts with the entry's;
    the longest wins, then the one with the longer host, and of two equal ones
    "block". Pages that none fits get a null rule and the `default` verdict;
    so do null urls and such without "://". All rows and columns of `pages`
    stay, but those named host, path, rule or verdict are replaced.

    Hosts and their parent domains pass a Bloom filter of the listed hosts. The
    few left are joined with the path lengths listed for their host, and cut
    there. A second filter, of whole entries, lets few unlisted cuts through;
    an exact join with the list removes those. Each filter has at most
    `filter_words` blocks of 64 bits.
    """
    entries = (
        listed.filter(F.length("host") > 0)
        .groupBy(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"))
        .agg(F.max("verdict").alias("rule_verdict"))
    )
    hosts = entries.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    labels = entries.select(F.collect_set(F.size(F.split("rule_host", r"\.")))).scalar()
    rule = F.concat("rule_host", "rule_path")
    host_listed, entry_listed = _filter(hosts, F.col("rule_host"), filter_words), _filter(entries, rule, filter_words)

    parted = pages.drop("host", "path", "rule", "verdict").select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    domains = (
        parted.filter("host <> ''")
        .select("host", "path", F.explode(labels).alias("labels"))
        .filter(F.size(F.split("host", r"\.")) >= F.col("labels"))
        .select("host", "path", F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("labels")).alias("rule_host"))
    )
    cuts = (
        domains.filter(host_listed(F.col("rule_host")))
        .join(hosts, "rule_host")
        .select("host", "path", "rule_host", F.explode("lengths").alias("chars"))
        .filter(F.length("path") >= F.col("chars"))
        .select("host", "path", "rule_host", F.substring(F.col("path"), F.lit(1), F.col("chars")).alias("rule_path"))
    )
    hits = cuts.filter(entry_listed(rule)).distinct()
    best = F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), "rule_verdict"))
    judged = (
        hits.join(entries, ["rule_host", "rule_path"]).groupBy("host", "path").agg(best.alias("best"))
        .select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    )
    return parted.join(judged, ["host", "path"], "left").select(
        *[c for c in parted.columns if c not in ("host", "path")], "host", "path", "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
