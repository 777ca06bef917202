"""URL filtering by rules that are looked up through their rarest word."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.llm.tables import saved
from ragloom.sources.tables import read_table

#: Verdicts by host and start of path; a rule holds for subdomains too, and the longest that fits decides.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Words of hosts and paths that mark unwanted sites in any case of letters, where no site rule fits; a hyphen stands between two words.
BLOCKED_WORDS = [
    # gambling
    "baccarat", "bets", "betting", "blackjack", "bookmaker", "bookmakers", "casino", "casinos", "free-spins", "jackpots", "online-slots",
    "poker", "roulette", "slot-machine", "slot-machines", "sportsbook", "sportsbooks",
    # adult content
    "camgirls", "cam-girls", "escort-service", "escorts", "hentai", "hookup", "hookups", "live-sex", "milf", "nsfw", "nudes", "porn",
    "porno", "pornography", "sex-cams", "sex-chat", "sex-videos", "webcam-girls", "xxx",
    # medicines without prescription
    "buy-pills", "cheap-meds", "cialis", "diet-pills", "levitra", "no-prescription", "online-pharmacy", "pills", "steroids-online",
    "tramadol", "viagra", "xanax",
    # loans and quick money
    "bad-credit", "binary-options", "cash-advance", "earn-money-fast", "get-rich", "instant-loan", "instant-loans", "payday-loan",
    "payday-loans", "work-from-home",
    # copied and cracked works
    "cracked-software", "free-keygen", "full-crack", "keygen", "keygens", "license-crack", "nulled", "serial-keys", "torrent", "torrents",
    "warez",
    # forgeries, link farms and traps
    "buy-backlinks", "buy-followers", "buy-likes", "essay-writing-service", "fake-id", "fake-watches", "free-gift-card", "link-farm",
    "malware-download", "phishing", "replica-handbags", "replica-watches", "spam",
]

RULE = "rule string, verdict string, by_site boolean, pattern string, words array<string>"


def site_rule(rule: str, verdict: str) -> tuple:
    """A rule for a host, its subdomains and the paths that start alike; a word that the path may continue isn't indexed."""
    words = re.findall(r"[A-Za-z0-9]+(?![A-Za-z0-9]|$)", rule)
    return rule, verdict, True, rf"^([^/]*\.)?{re.escape(rule)}", words


def word_rule(words: str, verdict: str) -> tuple:
    return words, verdict, False, rf"(?i)(^|[^A-Za-z0-9]){re.escape(words)}([^A-Za-z0-9]|$)", re.findall(r"[A-Za-z0-9]+", words)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty where it is null or has no ``://``."""
    parts = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(parts(1), string.ascii_uppercase, string.ascii_lowercase), parts(2)


def judged_urls(urls: DataFrame, rules: list[tuple], job: str = "url-rules") -> DataFrame:
    """The best rules for each distinct ``url`` that any rule fits: ``url, site_rule, site_verdict, word_verdict``.

    Each rule is indexed by the one of its words that is rarest among all URLs. The words of a URL fetch the rules
    indexed by them, as they stand and in lower case, and only those run their pattern on the URL's host and path. Of site rules the longest wins.
    """
    spark = urls.sparkSession
    host, path = host_and_path(F.col("url"))
    small = F.translate("place", string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_distinct(F.filter(F.split(F.concat_ws("/", "place", small), "[^A-Za-z0-9]+"), lambda w: w != ""))
    tokens = (urls.select("url").filter("url IS NOT NULL").distinct().withColumn("place", F.concat(host, path))
              .select("url", "place", F.explode(words).alias("word")))
    listed = spark.createDataFrame(rules, RULE)
    rule_words = listed.select("rule", F.explode("words").alias("word"))
    common = tokens.join(rule_words.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = (rule_words.join(common, "word", "left").groupBy("rule")
              .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))
    index = saved(listed.join(rarest, "rule").select("word", "rule", "verdict", "by_site", "pattern"), job)
    fitting = tokens.join(index, "word").filter(F.expr("place RLIKE pattern"))
    longest = F.when(F.col("by_site"), F.struct(F.length("rule").alias("length"), "rule", "verdict"))
    return saved(fitting.groupBy("url").agg(F.max(longest).alias("site"), F.max(F.when(~F.col("by_site"), F.col("verdict"))).alias("word_verdict"))
                 .select("url", F.col("site.rule").alias("site_rule"), F.col("site.verdict").alias("site_verdict"), "word_verdict"), job)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each of ``pages`` by its URL: a site rule decides, else blocked words, else it is allowed.

    A page without a URL has an empty host and path and is allowed. Repeated rows are judged alike, one by one.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    rules = [site_rule(*r) for r in SITE_RULES.items()] + [word_rule(w, "block") for w in BLOCKED_WORDS]
    host, path = host_and_path(F.col("url"))
    return (pages.join(judged_urls(pages, rules), "url", "left")
            .select("page_id", host.alias("host"), path.alias("path"), F.col("site_rule").alias("rule"),
                    F.coalesce("site_verdict", "word_verdict", F.lit("allow")).alias("verdict")))
