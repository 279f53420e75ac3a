"""Allow or block URLs using a broadcast trie over reversed host labels and path segments.

`www.example.com` with `/en/news` is stored under com, example, www, and from there under the path's
segments. Matching a URL takes one traversal of its labels, regardless of the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    translate,
    when,
)

from tallyhouse.llm.corpus import iter_broadcast_blocks
from tallyhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Maximum size of one broadcast trie. Larger rule sets are split into several tries, applied in sequence.
TRIE_BYTES = 128 * 2**20
NODE_BYTES = 256

# A node is a dictionary of its children. These sentinel keys cannot collide with labels or segments.
PATHS, ENDINGS = 0, 1

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches are compared field by field, and the greatest takes precedence.
MATCH_SCHEMA = "struct<n_labels: int, path_length: int, blocks: boolean, rule: string>"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each row of `pages` (`page_id`, `url`).

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased, and the path
    continues up to `?` or `#`. Both are empty for a null URL or one without `://`.

    `rules` has `verdict`, `host` and `path`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's; an empty or null host or path is a wildcard. Precedence is longest host, then
    longest path, then block over allow. If no rule matches, `rule` is null and the verdict is `default`.
    A verdict other than allow or block raises ValueError. Long URLs, duplicate rows and null ids need no
    special handling. Other columns are ignored, and empty input gives empty output.
    """
    _validate_verdict(default)
    host, path = (
        coalesce(regexp_extract("url", URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    urls = urls.withColumn("match", lit(None).cast(MATCH_SCHEMA))

    rules = (
        rules.select("verdict", _ascii_lower(col("host")).alias("host"), "path")
        .fillna("")
        .distinct()
    )
    rule_text = concat("host", "path")
    estimated_bytes = octet_length(rule_text) + NODE_BYTES * (
        regexp_count(rule_text, lit("[./]")) + 3
    )
    for batch_index, rule_batch in enumerate(
        iter_broadcast_blocks(rules, estimated_bytes, trie_bytes)
    ):
        if batch_index:
            urls = materialize(urls, "url_matches")
        trie = pages.sparkSession.sparkContext.broadcast(
            build_trie(zip(*rule_batch.to_pydict().values()))
        )
        urls = urls.withColumn("match", greatest("match", _match_url(trie)))

    match = col("match")
    verdict = when(match.isNull(), default).when(match.blocks, BLOCK).otherwise(ALLOW)
    return urls.select(
        "page_id", "host", "path", match.rule.alias("rule"), verdict.alias("verdict")
    )


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie from (verdict, host, path) rules.

    The text after a path's last slash is stored under `ENDINGS` and matched as a prefix of the URL's segment.
    """
    root = {}
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        labels = host.split(".")[::-1] if host else []
        *segments, last_segment = path.split("/")
        node = root
        for key in (*labels, PATHS, *segments, ENDINGS, len(last_segment)):
            node = node.setdefault(key, {})
        match = (len(labels), len(path), verdict == BLOCK, host + path)
        node[last_segment] = max(match, node.get(last_segment, match))
    return root


def find_longest_match(trie: dict, host: str, path: str) -> tuple | None:
    """Return the highest-precedence rule matching a URL as a `MATCH_SCHEMA` tuple, or None."""
    host_nodes = [trie]
    for label in reversed(host.split(".")):
        if label not in host_nodes[-1]:
            break
        host_nodes.append(host_nodes[-1][label])
    segments = path.split("/")
    for node in reversed(host_nodes):
        if PATHS in node and (match := _find_longest_path_match(node[PATHS], segments)):
            return match
    return None


def _find_longest_path_match(node: dict, segments: list[str]) -> tuple | None:
    matches = []
    for segment in segments:
        for length, prefixes in node.get(ENDINGS, {}).items():
            if match := prefixes.get(segment[:length]):
                matches.append(match)
        if (node := node.get(segment)) is None:
            break
    return max(matches, default=None)


def _match_url(trie: Broadcast[dict]) -> Column:
    fields = {
        "n_labels": pa.int32(),
        "path_length": pa.int32(),
        "blocks": pa.bool_(),
        "rule": pa.string(),
    }

    @arrow_udf(MATCH_SCHEMA)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [find_longest_match(root, host, path) for host, path in urls],
            pa.struct(fields),
        )

    return match("host", "path")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {verdict!r}")
