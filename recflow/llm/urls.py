"""Allow and block lists for URLs, matched by the longest rule."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules are sent to every executor, so a list beyond this size is refused.
MAX_RULES_BYTES = 64 << 20
#: The verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"


class Trie:
    """Rules by their host's labels from the last to the first, then by the segments of their path.

    A node is a dict of children; key ``HERE`` holds what ends there.  For
    hosts that is the trie of their paths, for paths the rules by the begun
    segment that their path ends with (empty after a slash).
    """
    HERE = None

    def __init__(self, rules: list[Rule]):
        self.hosts: dict = {}
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(self.HERE, {})
            *segments, begun = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            known = node.setdefault(self.HERE, {}).setdefault(begun, rule)
            if known.verdict == "allow":   # of two rules for one place, the block rule holds
                node[self.HERE][begun] = rule

    def match(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the most host labels, then with the longest path."""
        found, node = None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if self.HERE in node:
                found = self._match_path(node[self.HERE], path) or found
        return found

    def _match_path(self, node: dict, path: str) -> Rule | None:
        found, segments = None, path.split("/")
        for k, segment in enumerate(segments):
            begun = [b for b in node.get(self.HERE, ()) if "/".join(segments[k:]).startswith(b)]
            if begun:
                found = node[self.HERE][max(begun, key=len)]
            node = node.get(segment) if k < len(segments) - 1 else None
            if node is None:
                break
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``page_id, url``.

    ``rule`` is host and path of the longest fitting rule, null if none fits;
    the verdict is then ``default``.  A URL without a path (``http://a.b``)
    doesn't start with ``/``, so only rules with an empty path fit it.
    """
    size = sum(len(r.host) + len(r.path) for r in rules)
    if size > MAX_RULES_BYTES:
        raise ValueError(f"rules of {size} characters; at most {MAX_RULES_BYTES} can be sent to each executor")
    shared = pages.sparkSession.sparkContext.broadcast([tuple(r) for r in rules])

    @F.pandas_udf("struct<rule: string, verdict: string>")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = Trie([Rule(*r) for r in shared.value])
        for hosts, paths in parts:
            found = [trie.match(host, path) for host, path in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                                "verdict": [r.verdict if r else default for r in found]})

    host, path = url_parts(F.col("url"))
    return pages.select("page_id", host.alias("host"), path.alias("path")) \
        .withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.*")
