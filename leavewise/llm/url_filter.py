"""Judging URLs against a list of rules for hosts and paths.

A rule such as ``example.com/en/`` holds for the host, all its subdomains and
every path that starts like the rule's. Each URL is turned into the canonical
rule texts that could hold for it. A blocked Bloom filter over the listed rules
drops nearly all of those that are not listed, and an exact hash join removes
the filter's false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter never has more than this many blocks of 64 bits (about 1 MB as
# rows), so it can go to every executor however long the list is. A longer list
# only lets more false positives through to the exact join.
MOST_BLOCKS = 65_536
RULES_PER_BLOCK = 4
BITS_PER_RULE = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits of its block that a key sets: four, each from six bits of a second hash."""
    second = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_RULE):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict of the longest fitting rule on every URL.

    ``rules`` has ``rule`` (host, ``/``, start of the path) and ``verdict``. Returns
    one row for each row of ``pages``: id, ``host``, ``path``, ``rule`` and
    ``verdict``; a URL that no rule fits has a null rule and is allowed. Of rules
    equally long, the one with the longer host wins; of one rule listed twice, the
    verdict ``block``. Null rules are ignored. Null or malformed URLs have an empty
    host and path, which no rule fits.
    """
    listed = (
        rules.where(F.col("rule").contains("/"))
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))
        .withColumn("path_length", F.length("rule") - F.length(F.substring_index("rule", "/", 1)))
    )
    # Only lengths that some rule has can fit: a few small numbers.
    shape = listed.agg(F.count("*"), F.collect_set("labels"), F.collect_set("path_length")).first()
    blocks = min(MOST_BLOCKS, shape[0] // RULES_PER_BLOCK + 1)
    bloom = listed.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("word"))

    host, path = host_and_path(F.col(url))
    urls = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    labels = F.array(*(F.lit(n) for n in sorted(shape[1]))) if shape[1] else F.array().cast("array<int>")
    lengths = F.array(*(F.lit(n) for n in sorted(shape[2]))) if shape[2] else F.array().cast("array<int>")
    has_labels = F.size(F.split("host", r"\."))
    candidates = (
        urls.where("host != '' AND path != ''")
        .select("host", "path")
        .distinct()
        .withColumn("n", F.explode(F.filter(labels, lambda n: n <= has_labels)))
        .withColumn("m", F.explode(F.filter(lengths, lambda m: m <= F.length("path"))))
        .withColumn("end", F.expr("substring_index(host, '.', -n)"))
        .select("host", "path", F.concat("end", F.expr("substring(path, 1, m)")).alias("rule"), F.length("end").alias("host_length"))
    )
    possible = (
        candidates.withColumn("block", _block(F.col("rule"), blocks))
        .withColumn("mask", _bits(F.col("rule")))
        .join(F.broadcast(bloom), "block")
        .where(F.col("word").bitwiseAND(F.col("mask")) == F.col("mask"))
        .select("host", "path", "rule", "host_length")
    )
    best = (
        possible.join(listed.select("rule", "verdict").hint("shuffle_hash"), "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
