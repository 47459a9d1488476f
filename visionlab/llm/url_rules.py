"""Allow and block rules for page addresses, looked up by their rarest word.

A rule is a pattern in plain text. Each rule is filed under the one of its
whole words that the fewest addresses contain; an address then fetches only
the rules filed under its own words, and only those run as regular expressions.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[A-Za-z0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is matched against host and path, joined.

    ``||`` at its start means this host or a subdomain of it, followed by the
    pattern; otherwise the pattern may begin anywhere. ``*`` stands for any
    text. With ``host_word`` the pattern, in lower case, must stand in the host
    as whole words: ``casino`` fits ``casino-win.com``, not ``casinova.com``.
    ``weight`` decides between rules that fit: the greatest wins, then the
    longer pattern, then ``allow``.
    """

    pattern: str
    verdict: str
    weight: int = 0
    host_word: bool = False

    @property
    def text(self) -> str:
        return self.pattern.removeprefix("||")

    @property
    def regex(self) -> str:
        if self.host_word:
            return r"^(?:[^/]*[^A-Za-z0-9/])?" + "[^/]*".join(map(re.escape, self.text.split("*"))) + r"(?![A-Za-z0-9])"
        body = "(?s:.*)".join(re.escape(part) for part in self.text.split("*"))
        return r"^(?:[^/]*\.)?" + body if self.pattern.startswith("||") else body

    def words(self) -> list[str]:
        """Words of the pattern that every fitting address has as whole words."""
        closed = self.host_word or self.pattern.startswith("||")
        return [m[0] for m in WORD.finditer(self.text)
                if (closed if m.start() == 0 else self.text[m.start() - 1] != "*")
                and (self.host_word if m.end() == len(self.text) else self.text[m.end()] != "*")]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^A-Za-z0-9]+"))


def word_counts(addresses: DataFrame, words: list[str]) -> dict[str, int]:
    """How many of ``addresses(address)`` contain each of the rules' words."""
    found = (addresses.select(F.explode(F.filter(_words(F.col("address")), lambda w: w.isin(words))).alias("word"))
             .groupBy("word").count())
    return {r["word"]: r["count"] for r in found.collect()}  # one row per word of a rule


def file_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest word; those without a whole word are filed under the empty word."""
    filed: dict[str, list[UrlRule]] = {}
    for rule in rules:
        word = min(rule.words(), key=lambda w: (counts.get(w, 0), w), default="")
        filed.setdefault(word, []).append(rule)
    return filed


_RULE = "struct<rank:int,verdict:string,text:string,regex:string,word:string>"


def best_rule(address: Column, rules: list[UrlRule], counts: dict[str, int]) -> Column:
    """The winning rule for each address as a struct with ``verdict`` and ``text``, or null.

    The rules form a hash table, an array of about twice as many places as
    there are words, so an address reaches its rules without a search.
    """
    order = sorted(rules, key=lambda r: (r.weight, len(r.text), r.verdict == "allow"))
    rank = {r: i for i, r in enumerate(order)}
    filed = file_rules(rules, counts)
    places: list[list[dict]] = [[] for _ in range(2 * len(filed) + 1)]
    for word, found in filed.items():
        places[crc32(word.encode()) % len(places)] += [
            {"rank": rank[r], "verdict": r.verdict, "text": r.text, "regex": r.regex, "word": word} for r in found]
    table = F.from_json(F.lit(json.dumps(places)), f"array<array<{_RULE}>>")

    def fetch(word: Column) -> Column:
        return F.filter(F.get(table, (F.crc32(word) % len(places)).cast("int")), lambda r: r["word"] == word)

    fetched = F.flatten(F.transform(F.array_union(F.array(F.lit("")), _words(address)), fetch))
    return F.array_max(F.filter(fetched, lambda r: F.rlike(address, r["regex"])))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow",
               name: str = "judged") -> DataFrame:
    """``pages`` with a struct column ``name``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the pattern of the winning rule, null if none fits, in which
    case the verdict is ``default``. A null address, or one without ``://``,
    has an empty host and path. Rows and other columns stay as they are; a
    column called ``name`` is replaced.
    """
    url = F.col(url_col)
    address = F.concat(url_host(url), url_path(url))
    words = sorted({w for r in rules for w in r.words()})
    counts = word_counts(pages.select(address.alias("address")), words) if words else {}
    best = best_rule(address, rules, counts)
    return pages.withColumn(name, F.struct(url_host(url).alias("host"), url_path(url).alias("path"), best["text"].alias("rule"),
                                           F.coalesce(best["verdict"], F.lit(default)).alias("verdict")))
