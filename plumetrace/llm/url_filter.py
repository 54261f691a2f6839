"""Filter of page addresses: host and path rules first, then a weighted vocabulary of URL terms.

Rules are written ``host/path``. A rule fits its host and all subdomains when the address's path
starts with the rule's path; the longest fitting rule decides. Other addresses are judged by their
terms, found in one pass by an Aho-Corasick automaton. A term counts only between characters other
than letters and digits. One strict term rejects an address, and so do soft terms whose weights,
each term counted once in whatever form, reach ``SOFT_LIMIT``.

The vocabulary is the file ``url_terms.txt``, with English, French, German and Spanish terms. Each line
has a weight and all forms of one term. ``read_terms`` reads other lists of the same format.
"""

import pkgutil
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.session import read_table

ALLOW, BLOCK = "allow", "block"

RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

SOFT_LIMIT = 2


def read_terms(lines: Iterable[str]) -> dict[str, tuple[str, int]]:
    """The term, named by its first form, and its weight for each form in ``lines``; a weight of ``SOFT_LIMIT`` or more makes it strict."""
    terms = {}
    for weight, *forms in filter(None, map(str.split, lines)):
        terms |= {form: (forms[0], int(weight)) for form in forms}
    return terms


@cache
def common_terms() -> Mapping[str, tuple[str, int]]:
    """The vocabulary that comes with this package."""
    return read_terms(pkgutil.get_data(__package__, "url_terms.txt").decode().splitlines())


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path of an address; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "replace").lower().decode(), slash + path


class UrlJudge:
    """Judges addresses by the given rules and terms."""

    def __init__(self, rules: Mapping[str, str], terms: Mapping[str, tuple[str, int]], soft_limit: int):
        self.verdicts, self.soft_limit = dict(rules), soft_limit
        self.paths: dict[str, list[str]] = {}
        for rule in sorted(rules, key=len, reverse=True):
            host, _, path = rule.partition("/")
            self.paths.setdefault(host, []).append("/" + path)
        self.terms = ahocorasick.Automaton()
        for form, (term, weight) in terms.items():
            self.terms.add_word(form, (len(form), term, weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> str | None:
        """The longest rule that fits, or None."""
        fits, labels = [], host.split(".")
        for i in range(len(labels)):
            parent = ".".join(labels[i:])
            fits += [parent + p for p in self.paths.get(parent, ()) if path.startswith(p)]
        return max(fits, key=len, default=None)

    def rejects(self, url: str) -> bool:
        """Whether the address holds one strict term, or enough different soft ones."""
        text, seen, total = url.lower(), set(), 0
        if not len(self.terms):
            return False
        for last, (length, term, weight) in self.terms.iter(text):
            first = last - length + 1
            bounded = not text[first - 1:first].isalnum() and not text[last + 1:last + 2].isalnum()
            if bounded and term not in seen:
                seen.add(term)
                total += weight
        return total >= self.soft_limit


def judge(url: Column, rules: Mapping[str, str] = RULES, terms: Mapping[str, tuple[str, int]] | None = None,
          soft_limit: int = SOFT_LIMIT) -> Column:
    """``struct<host, path, rule, verdict>`` for a column of addresses.

    ``rule`` is null where the terms decide. Null and malformed addresses have empty host and path;
    null has no terms and is allowed. ``terms`` are those of ``read_terms``, by default the common ones.
    Rules and terms are configuration and travel with the task.
    """
    terms = common_terms() if terms is None else terms

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by = UrlJudge(rules, terms, soft_limit)
        for urls in batches:
            rows = []
            for url in urls:
                host, path = split_url(url)
                rule = by.rule(host, path)
                verdict = by.verdicts[rule] if rule else BLOCK if by.rejects(url or "") else ALLOW
                rows.append((host, path, rule, verdict))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return judged(url)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page, one row per row of ``pages``."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", judge(F.col("url")).alias("by")).select("page_id", "by.*")
