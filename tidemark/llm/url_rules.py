"""Judge urls by pattern rules that are indexed by their rarest word.

A rule is a regular expression that cannot match a url lacking certain whole
words. Each rule is filed under the one of its words that the fewest urls
have. The words of a url fetch the rules filed under them, and only those
rules run their expressions. The index is a constant of the query, so the
judgement is one pass over the urls without a shuffle.

Defined results: a url that is null or has no ``://`` has an empty host and
path, which no rule fits. Of several rules that fit, a site rule goes before
a word or path rule, then the longest wins, then a block, then the greater name.
Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_A_WORD = r"[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host and path; a url without all of ``words`` cannot match it."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    is_site: bool


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Fits a host and its subdomains where the path begins with ``path``."""
    # The path may end inside a word, so its last word is no sure sign.
    sure = re.split(NOT_A_WORD, host.lower()) + re.split(NOT_A_WORD, path)[:-1]
    pattern = rf"^([^/]*\.)?{_literal(host.lower())}{_literal(path)}"
    return UrlRule(host.lower() + path, verdict, pattern, tuple(w for w in sure if w), True)


def word_rule(verdict: str, *words: str) -> UrlRule:
    """Fits where the host has all of the words, in this order."""
    pattern = r"^([^/]*[^a-z0-9/])?" + r"[^a-z0-9/]([^/]*[^a-z0-9/])?".join(words) + r"([^a-z0-9]|$)"
    return UrlRule(" ".join(words), verdict, pattern, words, False)


def path_rule(verdict: str, *words: str) -> UrlRule:
    """Fits where the path has the words next to each other, in this order and in any case."""
    pattern = r"(?is)^[^/]*/(.*[^a-z0-9])?" + NOT_A_WORD.join(words) + r"([^a-z0-9]|$)"
    return UrlRule("/" + " ".join(words), verdict, pattern, words, False)


def word_pairs(verdict: str, some: str, others: str) -> tuple[UrlRule, ...]:
    """Word rules for each of some words with each of the others, in both orders."""
    return tuple(word_rule(verdict, *pair) for a in some.split() for b in others.split() for pair in ((a, b), (b, a)))


def _literal(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


SITE_RULES = (
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
# Words that mark unwanted hosts on their own.
UNWANTED_WORDS = {
    "adult": "bangbros brazzers camgirl camgirls chaturbate escorts hentai livejasmin livesex milf nudes onlyfans porn porno pornhub "
    "pornstar pornstars redtube sexcam sexcams sexchat sexshop sextube stripchat xhamster xnxx xvideos xxx youporn",
    "gambling": "1xbet baccarat bet365 betting betway blackjack bookmaker bookmakers bwin casino casinos freebets freespins jackpot "
    "jackpots poker pokerstars roulette slots sportsbook sportsbooks",
    "adverts": "adclick adclicks adexchange adform adnxs adroll adserver adservers adserving adsystem criteo doubleclick "
    "googlesyndication outbrain popads popunder popunders taboola",
    "tracking": "adtrack adtracker adtracking clicktrack clicktracker clicktracking quantserve scorecardresearch statcounter trackclick",
    "spam": "cialis levitra linkfarm phentermine pills spamfarm tramadol viagra",
    "malware": "keygen keygens keylogger warez",
}
# Words that are harmless alone and mark unwanted hosts together.
UNWANTED_PAIRS = {
    "adult": ("adult erotic naked nude sex sexy", "cam cams chat clips dating girls live movies photos pics shop tube video videos x"),
    "gambling": ("bet bets gamble gambling lotto spins wager", "best bonus free live lucky online sports tips win"),
    "adverts": ("ad ads advert adverts banner popup", "click clicks exchange media network rotator serve server servers serving"),
    "tracking": ("ad ads click clicks email pixel visitor", "beacon counter track tracker trackers tracking trk"),
    "spam": ("backlink backlinks link links seo spam", "blast buy cheap exchange farm farms mail"),
    "pharmacy": ("drugs meds pharmacy", "buy cheap discount generic"),
    "goods": ("handbags replica rolex", "buy cheap outlet watches"),
    "loans": ("payday", "advance cash fast loan loans"),
    "malware": ("exploit malware spyware trojan virus", "download downloads drop dropper kit payload"),
    "pirated": ("crack cracks serial", "download downloads free keys software"),
}
# Phrases that mark unwanted pages on any host.
UNWANTED_PATHS = {
    "adult": "free porn, live sex, nude pics, porn videos, sex cams, sex videos, xxx videos",
    "gambling": "casino bonus, free bets, free spins, online betting, online casino, online poker, online slots, sports betting",
    "adverts": "ad click, ad server, ads click, adserver, banner ads, popunder, sponsored links",
    "tracking": "click track, click tracking, email open gif, pixel gif, track click, tracking pixel",
    "spam": "buy backlinks, buy cialis, buy viagra, cheap pills, make money fast, payday loans, replica watches, weight loss pills",
    "malware": "codec install exe, crack keygen, flash player update exe, free crack download, keygen download, serial keygen",
}
SPAM_RULES = (
    *(word_rule("block", word) for words in UNWANTED_WORDS.values() for word in words.split()),
    *(rule for some, others in UNWANTED_PAIRS.values() for rule in word_pairs("block", some, others)),
    *(path_rule("block", *phrase.split()) for phrases in UNWANTED_PATHS.values() for phrase in phrases.split(", ")),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it has no ``://``."""
    found = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1)
    rest = F.substring_index(rest, "?", 1)
    host = F.translate(F.substring_index(rest, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.substring(rest, F.length(F.substring_index(rest, "/", 1)) + 1, F.length(rest))
    return F.when(found, host).otherwise(""), F.when(found, path).otherwise("")


def url_words(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), NOT_A_WORD))


def word_frequencies(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """In how many urls each word of the rules stands: one number per word, whatever the table's size."""
    words = sorted({w for rule in rules for w in rule.words})
    seen = addresses.select(F.explode(url_words(F.col("address"))).alias("word")).where(F.col("word").isin(words))
    return {r["word"]: r["n"] for r in seen.groupBy("word").agg(F.count("*").alias("n")).collect()}


def rule_index(rules: Sequence[UrlRule], frequency: dict[str, int]) -> Callable[[Column], Column]:
    """A function from a word to the rules filed under it, or null.

    Spark finds a map's key by walking all keys, so words are dealt out to as
    many small maps as there are words, and a lookup costs the same for any
    number of rules.
    """
    filed: dict[str, list[dict[str, object]]] = {}
    for rule in rules:
        entry = {"is_site": rule.is_site, "length": len(rule.name), "verdict": rule.verdict, "name": rule.name, "pattern": rule.pattern}
        filed.setdefault(min(rule.words, key=lambda w: (frequency.get(w, 0), w)), []).append(entry)
    slots: list[dict[str, object]] = [{} for _ in range(max(1, len(filed)))]
    for word, entries in filed.items():
        slots[crc32(word.encode()) % len(slots)][word] = entries
    # Spark reads the text once, while it plans the query.
    entry_type = "struct<is_site:boolean,length:int,verdict:string,name:string,pattern:string>"
    index = F.from_json(F.lit(json.dumps(slots)), f"array<map<string,array<{entry_type}>>>")
    return lambda word: F.get(index, (F.crc32(word) % len(slots)).cast("int"))[word]


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Add host, path, rule, spam_words and verdict to ``urls``, whose only fixed column is ``url``.

    ``rule`` names the site rule that decided, ``spam_words`` the word or path rule;
    where neither did, the verdict is ``default``. Columns of these names in
    the input are replaced.
    """
    host, path = url_parts(F.col("url"))
    parts = urls.withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    index = rule_index(rules, word_frequencies(parts.select(address.alias("address")), rules))
    fetched = F.flatten(F.filter(F.transform(url_words(address), index), lambda found: found.isNotNull()))
    fitting = F.filter(fetched, lambda rule: F.rlike(address, rule["pattern"]))
    # array_max orders by the fields in turn; 'block' is greater than 'allow'.
    return (
        parts.withColumn("decided", F.array_max(fitting))
        .withColumns(
            {
                "rule": F.when(F.col("decided.is_site"), F.col("decided.name")),
                "spam_words": F.when(~F.col("decided.is_site"), F.col("decided.name")),
                "verdict": F.coalesce("decided.verdict", F.lit(default)),
            }
        )
        .drop("decided")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's url, and the rule that says so."""
    urls = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(urls, SITE_RULES + SPAM_RULES).select("page_id", "host", "path", "rule", "verdict", "spam_words")
