"""Allow and block rules over URLs, matched by a bit-parallel wildcard automaton.

A rule names a host and the beginning of a path, ``example.com/en/``; it fits the host and all
its subdomains, and of all rules that fit the longest decides.  Each rule becomes a glob over
the canonical URL ``.host/path``: ``*.example.com/en/**``, where ``*`` stays inside the host and
``**`` takes anything.  All globs are packed side by side into 64-bit words, one bit per
character, and every URL moves through all of them at once: a shift, a mask of the positions
that accept the next byte (Shift-And), and the wildcard positions that stay where they are.
The automaton steps over many URLs together, longest first, so that short ones drop out early.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.sources.tables import read_table

PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ANY, IN_HOST = "**", "*"


class GlobAutomaton:
    """Matches byte strings against many globs; ``*`` stops at a slash, ``**`` does not."""

    def __init__(self, globs: Sequence[str]):
        parts = [re.findall(r"\*\*|\*|[^*]", glob) for glob in globs]
        bits = sum(sum(p not in (ANY, IN_HOST) for p in own) + 1 for own in parts)
        words = max(1, -(-bits // 64))
        step = np.zeros((256, words * 64), dtype=bool)
        stay = np.zeros((256, words * 64), dtype=bool)
        start = np.zeros(words * 64, dtype=bool)
        self.final = []
        at = 0
        for own in parts:
            start[at] = True  # the bit before the first character
            for part in own:
                if part == ANY:
                    stay[:, at] = True
                elif part == IN_HOST:
                    stay[:, at] = True
                    stay[ord("/"), at] = False
                else:
                    for byte in part.encode():
                        at += 1
                        step[byte, at] = True
            self.final.append(at)
            at += 1
        self.step, self.stay, self.start = (
            np.packbits(rows, axis=-1, bitorder="little").view(np.uint64) for rows in (step, stay, start)
        )

    def match(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per glob: whether the whole text matches."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        octets = np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.start, (len(texts), 1))
        for position, count in enumerate(active.tolist()):
            own = state[:count]
            byte = octets[starts[:count] + position]
            moved = own << np.uint64(1)
            moved[:, 1:] |= own[:, :-1] >> np.uint64(63)  # globs may cross from one word to the next
            state[:count] = (moved & self.step[byte]) | (own & self.stay[byte])
        result = np.empty((len(texts), len(self.final)), dtype=bool)
        for column, bit in enumerate(self.final):
            result[order, column] = (state[:, bit >> 6] >> np.uint64(bit & 63)) & np.uint64(1)
        return result


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case."""
    return F.translate(
        F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz",
    )


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
               url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a URL.

    ``rules`` are (verdict, "host/path start").  The longest fitting rule decides, of equally
    long ones the first in code point order; URLs that no rule fits, also null ones and those
    without ``://``, have a null rule and the default verdict.
    """
    ordered = sorted(set(rules), key=lambda r: (-len(r[1]), r[1], r[0]))
    names = [rule for _, rule in ordered]

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton([f"{IN_HOST}.{rule}{ANY}" for rule in names])
        for hosts, paths in batches:
            fits = automaton.match([f".{h}{p}".encode() for h, p in zip(hosts, paths)])
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), -1) if names else np.full(len(hosts), -1)
            yield pd.Series(first.astype(np.int32))

    fitting = F.pandas_udf(run, "int")
    verdict_of = F.array(*[F.lit(verdict) for verdict, _ in ordered], F.lit(default))
    rule_of = F.array(*[F.lit(name) for name in names], F.lit(None).cast("string"))
    found = F.when(F.col("_rule") >= 0, F.col("_rule") + 1).otherwise(len(names) + 1)
    return (
        urls.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
        .withColumn("_rule", fitting("host", "path"))
        .withColumns({"rule": F.element_at(rule_of, found), "verdict": F.element_at(verdict_of, found)})
        .drop("_rule")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
