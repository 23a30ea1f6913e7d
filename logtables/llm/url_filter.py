"""Allow and block lists for URLs, judged by the longest entry that fits.

Entries name a host, which covers its subdomains, and the beginning of a path. They are kept in a
trie: first the host's labels from right to left, then the path's segments. The trie is sent to
every executor once, and each URL is judged by one walk down.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Characters of host and path that one list may have in all, which bounds the trie on each executor.
MAX_CHARS = 256 << 20


class Entry(NamedTuple):
    """One entry of a list: ``Entry("block", "example.org", "/es/")``."""

    verdict: str
    host: str
    path: str = "/"


class Node:
    """A label or segment in the trie, with what may follow it."""

    __slots__ = ("labels", "segments", "ends")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        #: Entries whose last path segment may be continued, by that segment.
        self.ends: dict[str, tuple[str, str]] = {}


def build_trie(entries: Iterable[Entry]) -> Node:
    """The trie of all entries. Where one is both allowed and blocked, it is blocked."""
    root, size = Node(), 0
    for entry in entries:
        size += len(entry.host) + len(entry.path)
        if size > MAX_CHARS:
            raise ValueError("this list is too long to send to every executor; split it by top-level domain")
        if entry.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"an entry allows or blocks, it can't {entry.verdict!r}")
        node = root
        for label in reversed(entry.host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *segments, last = entry.path.split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, Node())
        if node.ends.get(last, ("", ""))[1] != BLOCK:
            node.ends[last] = (f"{entry.host.lower()}{entry.path}", entry.verdict)
    return root


def judge(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The entry that fits with the longest host and then the longest path, and its verdict."""
    hosts, node = [], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        hosts.append(node)
    segments = path.split("/")
    for node in reversed(hosts):
        found = None
        for segment in segments:
            if node.ends:
                found = next((node.ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in node.ends), found)
            node = node.segments.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(spark: SparkSession, host: Column, path: Column, entries: Iterable[Entry], default: str = ALLOW) -> Column:
    """``struct<rule, verdict>`` for each host and path.

    ``rule`` is the entry that decided, as host and path in one, or null where none fits and
    ``default`` holds. A null host or path is read as empty, which no entry fits.
    """
    trie = spark.sparkContext.broadcast(build_trie(entries))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def verdicts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        root = trie.value
        for hosts, paths in batches:
            found = [judge(root, h or "", p or "") or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            rules, said = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(said, pa.string())], ["rule", "verdict"])

    return verdicts(host, path)
