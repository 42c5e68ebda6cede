"""Allows or blocks pages by URL, using a broadcast trie of rules.

The trie is keyed by host labels from right to left, followed by path segments, so lookup cost
depends on the length of the URL rather than the number of rules. It is packed into flat arrays,
with each node identified by a hash of the keys leading to it. A rule list too large for one
broadcast is split into several tries, and each batch of URLs is matched against them in turn within
a single pass over the data.
"""

import string
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from trendmill.llm.frames import (
    partition_into_blocks,
    iter_broadcast_values,
    map_shards,
    sanitize_text,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

# Maximum bytes of rule text per trie. The packed trie is two to three times this size.
MAX_TRIE_BYTES = 4 << 20

# Sentinel keys that cannot collide with a host label or path segment. They link a host to its
# paths, and a path to its rules, which are keyed by their last segment.
_PATHS, _RULES = "/", "//"
_ROOT = 0

# The verdicts a node can store, in ascending order of precedence.
_VERDICTS = (None, ALLOW, BLOCK)

# A matching rule: (rule length, host length, verdict index, rule text). The greater tuple takes
# precedence, and _NO_MATCH sorts below every real match.
_Match = tuple[int, int, int, str | None]
_NO_MATCH: _Match = (-1, -1, 0, None)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (host, path, verdict) tuples."""
    return spark.createDataFrame(list(rules), RULES_SCHEMA)


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    A rule has a `host`, a `path` and a `verdict`; nulls are treated as empty. It matches URLs on
    its host or any subdomain whose path starts with the rule's path. The longest rule wins, with
    ties going to the longer host and then to a block. If no rule matches the raw URL, `rule` is
    null and the verdict comes from the normalised URL, which drops the user info, port and trailing
    dot and uses `/` for an empty path. If that has no match either, the verdict is `default`.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW!r} or {BLOCK!r}")
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    norm_host = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    norm_path = F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    clean_rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rule_bytes = F.octet_length(F.concat_ws(" ", *clean_rules.columns))
    trie_broadcasts = [
        pages.sparkSession.sparkContext.broadcast(tuple(_build_trie(block.collect())))
        for block in partition_into_blocks(
            clean_rules.distinct(), rule_bytes, trie_bytes
        )
    ]

    def match_urls(*columns: pa.Array) -> pa.Array:
        hosts, paths, norm_hosts, norm_paths = (
            column.to_pylist() for column in columns
        )
        raw_urls = list(zip(hosts, paths))
        norm_urls = list(zip(norm_hosts, norm_paths))
        best_matches = dict.fromkeys([*raw_urls, *norm_urls], _NO_MATCH)
        for trie in (
            _Trie(*fields) for fields in iter_broadcast_values(trie_broadcasts)
        ):
            best_matches = {
                url: max([match, *trie.fitting(*url)])
                for url, match in best_matches.items()
            }
        results = [
            (
                best_matches[url][3],
                _VERDICTS[best_matches[url][2] or best_matches[norm_url][2]] or default,
            )
            for url, norm_url in zip(raw_urls, norm_urls)
        ]
        return pa.array(
            results, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    url_cols = "host", "path", norm_host, norm_path
    return with_struct_fields(
        parsed_pages, map_shards(match_urls, "rule string, verdict string", *url_cols)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash_child_node(node: int, key: str) -> int:
    return xxh3_128_intdigest(node.to_bytes(16, "big") + key.encode())


class _Trie(NamedTuple):
    """A rule trie packed into flat arrays.

    Stores the sorted node hashes as high and low 64-bit halves, each node's verdict, and the
    distinct lengths of the rules' last path segments.
    """

    highs: array
    lows: array
    verdicts: bytes
    last_lengths: list[int]

    def verdict(self, node: int) -> int | None:
        """Return the node's verdict index, or None if the node is not in the trie."""
        high, low = divmod(node, 1 << 64)
        idx = bisect_left(self.highs, high)
        while idx < len(self.highs) and self.highs[idx] == high:
            if self.lows[idx] == low:
                return self.verdicts[idx]
            idx += 1
        return None

    def descend(self, node: int, keys: list[str]) -> Iterator[int]:
        """Yield `node` and its descendants along `keys`, stopping at the first missing key."""
        yield node
        for key in keys:
            if self.verdict(node := _hash_child_node(node, key)) is None:
                return
            yield node

    def fitting(self, host: str, path: str) -> Iterator[_Match]:
        """Yield all matching rules. A rule's last path segment is matched as a prefix."""
        labels = host.split(".")
        segments = path.split("/")
        for n_labels, host_node in enumerate(self.descend(_ROOT, labels[::-1])):
            for depth, path_node in enumerate(
                self.descend(_hash_child_node(host_node, _PATHS), segments[:-1])
            ):
                segment = segments[depth]
                for length in takewhile(len(segment).__ge__, self.last_lengths):
                    if verdict := self.verdict(
                        _hash_child_node(path_node, _RULES + segment[:length])
                    ):
                        rule_host = ".".join(labels[-n_labels:])
                        rule = rule_host + "/".join(
                            [*segments[:depth], segment[:length]]
                        )
                        yield len(rule), len(rule_host), verdict, rule


def _build_trie(rules: Iterable[Row]) -> _Trie:
    nodes, last_lengths = {}, set()
    for host, path, verdict in rules:
        if verdict not in (ALLOW, BLOCK) or "/" in host:
            raise ValueError(
                f"not a rule: host {host!r}, path {path!r}, verdict {verdict!r}"
            )
        *segments, last_segment = path.split("/")
        node = _ROOT
        for key in [
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _RULES + last_segment,
        ]:
            nodes.setdefault(node := _hash_child_node(node, key), 0)
        nodes[node] = max(nodes[node], _VERDICTS.index(verdict))
        last_lengths.add(len(last_segment))
    sorted_nodes = sorted(nodes)
    highs, lows = (
        array("Q", (node >> shift & 2**64 - 1 for node in sorted_nodes))
        for shift in (64, 0)
    )
    return _Trie(highs, lows, bytes(map(nodes.get, sorted_nodes)), sorted(last_lengths))
