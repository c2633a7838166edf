"""Which URLs to crawl or keep: listed rules first, then rules mined from labels.

Frequent-pattern growth finds combinations of URL tokens that blocked URLs
share.  Those that are almost always blocked become rules, which also judge
URLs that nobody has labelled.  All of it runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import materialize

#: A combination must occur in this share of the blocked URLs, and be blocked in that share of its URLs.
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.8
#: With fewer blocked URLs, no combination that also occurs in others reaches that confidence.
LEAST_URLS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://``, with A-Z in lower case; empty without one."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return _part(url, 2)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule such as ``example.org/en/`` fits the host, its subdomains, and all
    paths that start alike.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """The different words of host and path, each marked with its place.  Numbers say nothing about a site."""

    def words(part: Column, place: str) -> Column:
        return F.transform(F.filter(F.split(part, "[^a-z]+"), lambda w: w != ""), lambda w: F.concat(F.lit(place), w))

    return F.sort_array(F.array_distinct(F.concat(words(host, "host:"), words(F.lower(path), "path:"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mark blocked URLs: ``tokens``, ``key``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and the boolean ``blocked``; null labels are left
    out.  ``support`` is a share of the blocked URLs, so it does not matter how
    rare those are.  ``key`` is the rule's rarest token, under which it is indexed.
    No rule contains another one, which would add nothing.

    Tokens that occur in exactly the same blocked URLs are mined as one item, so
    sites that share many words give one rule and not one for every subset.
    """
    sets = labelled.where("blocked IS NOT NULL").groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"))
    sets = materialize(sets, "url-sets")
    total = sets.agg(F.coalesce(F.sum("n_blocked"), F.lit(0))).first()[0]
    least = max(LEAST_URLS, math.ceil(min_support * total))
    # Where a token occurs among blocked URLs: two hashes that do not depend on their order.
    where = [F.bit_xor(F.when(F.col("n_blocked") > 0, F.xxhash64(F.lit(seed), "tokens"))).alias(f"where{seed}") for seed in (1, 2)]
    counts = [F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked")]
    single = sets.select(F.explode("tokens").alias("token"), "*").groupBy("token").agg(*counts, *where)
    single = materialize(single.where(F.col("n_blocked") >= least), "url-tokens")
    confident = F.col("n_blocked") >= min_confidence * F.col("n")
    alone = single.where(confident)
    # The least support bounds how many these are.
    items = single.where(~confident).groupBy("where1", "where2", "n_blocked").agg(F.min("token").alias("item"), F.collect_set("token").alias("members"))
    items = materialize(items.select("item", "members"), "url-items")
    baskets = labelled.where("blocked").select(F.array_intersect("tokens", items.agg(F.collect_set("item")).scalar()).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(total, 1))).fit(baskets)
    found = model.freqItemsets.where(F.col("freq") >= least).select("items", F.col("freq").alias("n_blocked"), F.explode("items").alias("item"))
    members = found.join(items, "item").select("items", "n_blocked", F.explode("members").alias("token")).join(single.select("token", "n"), "token")
    found = members.groupBy("items", "n_blocked").agg(F.sort_array(F.collect_set("token")).alias("needs"), F.min_by("token", F.struct("n", "token")).alias("key"))
    found = materialize(found.where(F.size("needs") > 1).drop("items"), "url-combinations")
    # In how many URLs each combination occurs, blocked or not.
    held = sets.select("tokens", "n", F.explode("tokens").alias("key")).join(found, "key").where(F.size(F.array_except("needs", "tokens")) == 0)
    together = held.groupBy("needs", "key", "n_blocked").agg(F.sum("n").alias("n")).where(confident)
    together = materialize(together, "url-sure-combinations")
    shorter = together.select(F.col("needs").alias("part"), "key")
    covered = together.select("needs", F.explode("needs").alias("key")).join(shorter, "key")
    covered = covered.where((F.size("part") < F.size("needs")) & (F.size(F.array_except("part", "needs")) == 0))
    together = together.join(covered.select("needs"), "needs", "left_anti")
    rules = alone.select(F.array("token").alias("tokens"), F.col("token").alias("key"), "n_blocked", "n").union(together.select("needs", "key", "n_blocked", "n"))
    share = (F.col("n_blocked") / F.lit(max(total, 1))).alias("support")
    return materialize(rules.select("tokens", "key", (F.col("n_blocked") / F.col("n")).alias("confidence"), share), "url-rules")


def judge_urls(
    pages: DataFrame, rules: dict[str, str], unwanted: list[str], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every URL.

    A listed rule decides where one fits.  Of the others, those whose host has a
    word of ``unwanted`` are blocked, and so are those with what such URLs have in
    common.  Null and malformed URLs have no
    tokens and are allowed; repeated rows are judged alike.
    """
    urls = pages.select(F.col(id_col), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    rule, listed = listed_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), listed.alias("listed"), url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    suspect = F.arrays_overlap("tokens", F.array(*[F.lit(f"host:{w}") for w in unwanted]).cast("array<string>"))
    named = F.when(suspect, F.lit("block"))
    # Listed rules decide paths of single sites, which says nothing about others.
    labelled = urls.select("tokens", suspect.alias("blocked"))
    mined = mine_rules(labelled).select(F.col("tokens").alias("needs"), "key")
    # URLs of one site share their tokens, so each combination is looked up once.
    sets = urls.where("listed IS NULL").select("tokens").distinct()
    hits = sets.select("tokens", F.explode("tokens").alias("key")).join(mined, "key")
    hits = hits.where(F.size(F.array_except("needs", "tokens")) == 0).select("tokens", F.lit("block").alias("mined")).distinct()
    return urls.join(hits, "tokens", "left").select(
        id_col, "host", "path", "rule", F.coalesce("listed", named, "mined", F.lit("allow")).alias("verdict")
    )
