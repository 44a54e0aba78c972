"""Allow and block rules for page addresses."""

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import read_table


@dataclass(frozen=True)
class PatternRule:
    """A pattern over whole lower-cased addresses and its verdict.

    ``*`` stands for any characters and ``^`` for one character that is no letter, digit,
    ``-``, ``_``, ``.`` or ``%``, or for the end of the address. All else is literal. The
    pattern may fit anywhere in the address.
    """

    pattern: str
    verdict: str

    def regex(self) -> str:
        special = {"*": ".*", "^": r"(?:[^\w\-.%]|$)"}
        return "".join(special.get(c, re.escape(c)) for c in self.pattern)

    def tokens(self) -> list[str]:
        """Literal letter and digit runs that every fitting address has as whole tokens."""
        return [m[0] for m in re.finditer(r"[a-z0-9]+", self.pattern) if m.start() and m.end() < len(self.pattern) and "*" not in (self.pattern[m.start() - 1], self.pattern[m.end()])]


#: Addresses whose pages carry no text worth keeping.
PATTERN_RULES = [PatternRule(p, v) for p, v in [
    ("://spam-farm.", "block"), ("://*.spam-farm.", "block"), ("-casino.", "block"), (".casino.", "block"), (".porn.", "block"), (".xxx/", "block"),
    ("/login^", "block"), ("/signup^", "block"), ("/cart^", "block"), ("/checkout^", "block"), ("/wp-admin/", "block"), ("/cgi-bin/", "block"),
    ("^sessionid=", "block"), ("^phpsessid=", "block"), ("/search?*q=", "block"), ("/robots.txt^", "allow"), ("/about/login^", "allow"),
]]
#: Place rules: host, path, verdict. Each fits the host and its subdomains; the longest fitting rule decides.
PLACE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    rest = F.coalesce(F.when(F.locate("://", url) > 0, F.expr("substring({0}, locate('://', {0}) + 3)".format("__url"))), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def place_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest place rule that fits, as a struct ``rule, verdict``; null if none does."""
    out = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        out = out.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
    return out


def url_tokens(url: Column) -> Column:
    return F.split(F.lower(url), "[^a-z0-9]+")


def index_rules(urls: DataFrame, rules: list[PatternRule], url: str = "url") -> dict[str, list[PatternRule]]:
    """Files every rule under the one of its literal tokens that fewest addresses contain.

    Token counts cover all addresses, for the rules' own tokens only. Rules without a
    literal token are filed under the empty string and tried on every address.
    """
    wanted = sorted({t for r in rules for t in r.tokens()})
    count = dict.fromkeys(wanted, 0)
    if wanted:
        hits = urls.select(F.explode(F.array_intersect(url_tokens(F.col(url)), F.array(*map(F.lit, wanted)))).alias("token"))
        count.update({r["token"]: r["count"] for r in hits.groupBy("token").count().collect()})
    index: dict[str, list[PatternRule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens(), key=lambda t: (count[t], t), default=""), []).append(rule)
    return index


def pattern_verdict(url: Column, index: dict[str, list[PatternRule]]) -> Column:
    """``allow`` or ``block`` from the indexed pattern rules.

    The address's tokens fetch candidate rules, and only these run their expression. An
    allow rule overrides block rules; an address that no rule fits is allowed, a null one too.
    """
    compiled = {token: [(rule.regex(), rule.verdict) for rule in rules] for token, rules in index.items()}

    @F.pandas_udf("string")
    def judge(urls: pd.Series) -> pd.Series:
        by_token = {token: [(re.compile(p, re.DOTALL), v) for p, v in rules] for token, rules in compiled.items()}
        always = by_token.pop("", [])
        split = re.compile("[^a-z0-9]+").split

        def one(address: str | None) -> str:
            low = (address or "").lower()
            rules = always + [r for t in by_token.keys() & set(split(low)) for r in by_token[t]]
            return min((v for p, v in rules if p.search(low)), default="allow")  # "allow" sorts before "block"

        return urls.map(one, na_action=None)

    return judge(url)


def filter_urls(pages: DataFrame, place_rules: list[tuple[str, str, str]], pattern_rules: list[PatternRule], url: str = "url") -> DataFrame:
    """Adds ``host, path, rule, verdict`` to every page, replacing columns of those names.

    A place rule decides where one fits and is named in ``rule``; elsewhere ``rule`` is null
    and the pattern rules decide.
    """
    kept = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
    host, path = host_and_path(F.col("__url"))
    named = kept.withColumn("__url", F.col(url)).withColumns({"host": host, "path": path})
    placed = named.withColumn("__place", place_rule(F.col("host"), F.col("path"), place_rules))
    judged = placed.withColumn("__pattern", pattern_verdict(F.col("__url"), index_rules(pages, pattern_rules, url)))
    return judged.withColumns({"rule": F.col("__place.rule"), "verdict": F.coalesce("__place.verdict", "__pattern")}).drop("__url", "__place", "__pattern")


def filter_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    judged = filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), PLACE_RULES, PATTERN_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
