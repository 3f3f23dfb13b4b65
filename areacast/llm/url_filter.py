"""Allow and block lists for URLs, by host and path.

The entries form a trie over the host's labels from the right (``org``,
``example``) and then over the path's segments. It is broadcast to the tasks,
which walk it once for each URL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import ascii_lower, read_table

#: Entries a trie may hold; about 300 bytes each on every executor's worker.
MOST_ENTRIES = 1_000_000


class Entry(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host, its subdomains and all paths that start so."""

    verdict: str
    host: str
    path: str


#: Spanish pages and one numbered English section of example.org, and German .com pages, stay out.
SITE_RULES = (
    Entry("allow", "org", "/"),
    Entry("block", "example.org", "/es/"),
    Entry("block", "example.org", "/en/1"),
    Entry("allow", "com", "/fr/"),
    Entry("block", "com", "/de/"),
)


class UrlTrie:
    """Longest-match lookup over allow and block entries.

    Nodes are dictionaries keyed by host label, then by whole path segment.
    An entry's last, perhaps unfinished segment is kept at the node above it.
    """

    def __init__(self, entries: Iterable[Entry]):
        self._root: dict = {}
        for n, entry in enumerate(entries, 1):
            if n > MOST_ENTRIES:
                raise ValueError(f"more than {MOST_ENTRIES} entries don't fit the broadcast trie")
            if entry.verdict not in ("allow", "block"):
                raise ValueError(f"verdict must be allow or block, not {entry.verdict!r}")
            node = self._root
            for label in reversed(entry.host.lower().split(".")):
                node = node.setdefault(label, {})
            *whole, last = entry.path.split("/")
            node = node.setdefault(("path",), {})
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault(("ends",), {})
            if ends.get(last) != "block":
                ends[last] = entry.verdict

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting entry as (host and path, verdict); of equal lengths, a block."""
        best, node, segments = (0, False, None), self._root, path.split("/")
        labels = host.split(".")
        for depth in range(1, len(labels) + 1):
            node = node.get(labels[-depth])
            if node is None:
                break
            if ("path",) in node:
                best = max(best, self._below(node[("path",)], ".".join(labels[-depth:]), segments), key=lambda x: x[:2])
        return best[2]

    @staticmethod
    def _below(node: dict, host: str, segments: list[str]) -> tuple[int, bool, tuple[str, str] | None]:
        best, walked = (0, False, None), ""
        for segment in segments:
            ends = node.get(("ends",), {})
            for size in range(len(segment), -1, -1) if ends else ():
                verdict = ends.get(segment[:size])
                if verdict:
                    rule = f"{host}{walked}{segment[:size]}"
                    best = (len(rule), verdict == "block", (rule, verdict))
                    break
            walked += segment + "/"
            node = node.get(segment)
            if node is None:
                break
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(df: DataFrame, entries: Iterable[Entry], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    The longest fitting entry decides, whether it allows or blocks. Without
    one, null and malformed URLs included, ``rule`` is null and ``verdict`` is
    ``default``.
    """
    trie = df.sparkSession.sparkContext.broadcast(UrlTrie(entries))

    @F.arrow_udf("struct<rule string, verdict string>")
    def judged(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in parts:
            found = [trie.value.match(h, p) or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    host, path = url_parts(F.col(url_col))
    return (df.withColumns({"host": host, "path": path})
            .withColumn("__judged", judged("host", "path"))
            .withColumns({"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")})
            .drop("__judged"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict of the site rules on every page, with the rule that decided."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
