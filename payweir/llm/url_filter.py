"""Allow or block URLs using host and path rules stored in a sorted digest index.

The index has one entry per rule, plus one per host that lists the path lengths of its rules. Spark
generates and hashes keys for a page's domains, then only for the candidate rules of the matched
hosts. A vectorised binary search finds the 64-bit xxhashes, and a comparison with the stored keys
rules out hash collisions.

The index is sharded by digest. Each executor fetches the shards once and its workers memory-map
them, so pages are not shuffled. If the index is too large to replicate to every executor, the
shards stay distributed and each distinct probe key is shuffled to its shard instead.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.llm.arrays import ranges, run_starts
from payweir.llm.rows import valid_utf8_text
from payweir.llm.shards import memory_map_shards, publish_shards
from payweir.primitives.joins import lookup
from payweir.workspace import materialize

SHARD_BYTES = 8 << 20
# Max index size to memory-map per executor, and the target probes per task for larger indexes.
MAX_INDEX_BYTES = 2 << 30
PROBES_PER_TASK = 1 << 18

_ENTRIES_SCHEMA = "array<struct<key: string, value: string>>"
# Suffix for host keys. No valid rule contains it, so host keys and rule keys cannot collide.
_HOST_KEY_MARKER = "?"
_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to rows with a ``url``.

    A rule has a ``host``, a ``path`` and a ``verdict`` of 'allow' or 'block'. It matches URLs on
    that host or its subdomains by path prefix. The longest matching rule takes precedence, with
    ties broken by the longer host, then by 'block'. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A URL that is null or has no '://' gets an empty host and path. A rule without a host or a
    verdict is ignored, and one without a path matches all paths. Long URLs are not truncated.
    Duplicate rows are preserved, as are other columns unless they share a name with an added one.
    Empty input produces empty output.
    """
    index = DigestIndex(_build_index_entries(rules))
    host, path = (
        F.regexp_extract(valid_utf8_text("url"), _HOST_AND_PATH_REGEX, group)
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        F.struct("*").alias("row"),
        _lowercase_ascii(host).alias("host"),
        path.alias("path"),
    )
    with_hosts = index.with_entries(parsed_pages, _host_keys(index.max_labels), "hosts")
    with_rules = index.with_entries(with_hosts, rule_keys(), "rules")

    def build_precedence_key(rule: Column) -> Column:
        lengths = F.length(rule.key), F.length(F.substring_index(rule.key, "/", 1))
        return F.struct(*lengths, rule.key.alias("rule"), rule.value.alias("verdict"))

    with_decision = with_rules.withColumn(
        "decision", F.array_max(F.transform("rules", build_precedence_key))
    )
    row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("decision.rule"))
        .withField("verdict", F.coalesce("decision.verdict", F.lit(default)))
    )
    return with_decision.select(row.alias("row")).select("row.*")


def parse_url_rules(lines: DataFrame, verdict: str = "block") -> DataFrame:
    """Parse rules from the ``value`` lines of a published domain list, URL list or hosts file.

    Drops schemes, IP addresses before a hostname, leading wildcards, query strings, comments and
    blank lines.
    """
    entry_regex = (
        r"^\s*(?:[0-9.:]+\s+(?=[^\s#]))?(?:\w+://)?(?:\*?\.)?([^\s/?#]*)([^\s?#]*)"
    )
    host, path = (F.regexp_extract("value", entry_regex, group) for group in (1, 2))
    rules = lines.select(
        host.alias("host"), path.alias("path"), F.lit(verdict).alias("verdict")
    )
    return rules.where("host != ''")


class DigestIndex:
    """Index from a unique ``key`` to its ``value``, stored as sharded arrays sorted by digest."""

    def __init__(self, entries: DataFrame):
        entries = materialize(entries)
        size_bytes, self.max_labels = entries.selectExpr(
            "coalesce(sum(octet_length(key) + octet_length(value) + 16), 1)",
            "coalesce(max(size(split(substring_index(key, '/', 1), '[.]'))), 1)",
        ).first()
        self._n_shards = math.ceil(size_bytes / SHARD_BYTES)
        shards = (
            self._placed(entries)
            .groupBy("shard")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(digest, key, value))) AS entries"
                )
            )
            .select("shard", "entries.digest", "entries.key", "entries.value")
        )
        self._files = publish_shards(shards) if size_bytes <= MAX_INDEX_BYTES else None
        self._shards = materialize(shards) if self._files is None else None

    def with_entries(
        self, pages: DataFrame, keys: Column, output_col: str
    ) -> DataFrame:
        """Add a column of entries matching ``keys``, which must depend only on host and path."""
        if self._files is None:
            return self._with_routed(pages, keys, output_col)
        files, num_shards = self._files, self._n_shards

        @F.arrow_udf(_ENTRIES_SCHEMA)
        def probe_index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            shards = {
                shard["shard"].as_py(): shard for shard in memory_map_shards(files)
            }
            return (_look_up_entries(probes, shards, num_shards) for probes in batches)

        # Spark cannot plan a Python UDF over nested lambdas, so separate them with an explode.
        probes = F.explode(
            F.array(F.transform(keys, lambda key: F.struct(key, F.xxhash64(key))))
        )
        return pages.withColumn(output_col, probes).withColumn(
            output_col, probe_index(output_col)
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        digest = F.xxhash64("key")
        return rows.withColumns(
            {"digest": digest, "shard": F.pmod(digest, F.lit(self._n_shards))}
        )

    def _with_routed(
        self, pages: DataFrame, keys: Column, output_col: str
    ) -> DataFrame:
        """Look up each distinct key once via a shuffle. Skewed keys and URLs are salted."""
        url_keys = materialize(
            pages.select("host", "path", F.explode(keys).alias("key")).distinct()
        )
        probes = materialize(self._placed(url_keys.select("key").distinct()))
        tasks_per_shard = math.ceil(
            max(probes.count(), 1) / self._n_shards / PROBES_PER_TASK
        )
        salted_probes = probes.withColumn(
            "task", F.pmod(F.hash("key"), F.lit(tasks_per_shard))
        )
        replicated_shards = self._shards.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(tasks_per_shard - 1)))
        )
        cogrouped = salted_probes.groupBy("shard", "task").cogroup(
            replicated_shards.groupBy("shard", "task")
        )
        matches = materialize(
            cogrouped.applyInArrow(_search_shard, "key string, value string")
        )
        matches_by_url = materialize(
            lookup(
                url_keys.withColumn("spread", F.xxhash64("host", "path")),
                matches,
                ["key"],
                "spread",
            )
            .where("value IS NOT NULL")
            .groupBy("host", "path")
            .agg(F.collect_list(F.struct("key", "value")).alias(output_col))
        )
        salted_pages = pages.withColumn("spread", F.xxhash64(F.to_json("row")))
        joined = lookup(salted_pages, matches_by_url, ["host", "path"], "spread").drop(
            "spread"
        )
        return joined.withColumn(
            output_col, F.coalesce(output_col, F.array().cast(_ENTRIES_SCHEMA))
        )


def find_entries(shard: pa.StructScalar, keys: pa.Array, digests: np.ndarray) -> tuple:
    """Return the indices of the ``keys`` found in a shard, and their values."""
    shard_digests = shard["digest"].values.to_numpy()
    starts = np.searchsorted(shard_digests, digests, "left")
    match_counts = np.searchsorted(shard_digests, digests, "right") - starts
    probe_indices = np.repeat(np.arange(len(keys)), match_counts)
    entry_indices = ranges(starts, match_counts)
    is_match = np.asarray(
        pc.equal(shard["key"].values.take(entry_indices), keys.take(probe_indices))
    )
    return probe_indices[is_match], shard["value"].values.take(entry_indices[is_match])


def _look_up_entries(
    probes: pa.ListArray, shards: dict, num_shards: int
) -> pa.ListArray:
    keys, digests = probes.flatten().flatten()
    digests = digests.to_numpy()
    values = np.full(len(keys), None)
    shard_ids = digests % num_shards
    order = np.argsort(shard_ids)
    for probe_indices in np.split(order, run_starts(shard_ids[order]))[1:]:
        if (shard := shards.get(shard_ids[probe_indices[0]])) is not None:
            positions, matched_values = find_entries(
                shard, keys.take(probe_indices), digests[probe_indices]
            )
            values[probe_indices[positions]] = matched_values.to_pylist()
    hits = np.flatnonzero(values)
    offsets = probes.offsets.to_numpy()
    columns = [keys.take(hits), pa.array(values[hits], pa.string())]
    entries = pa.StructArray.from_arrays(columns, ["key", "value"])
    return pa.ListArray.from_arrays(
        np.searchsorted(hits, offsets - offsets[0]), entries
    )


def _search_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    keys = probes["key"].combine_chunks()
    if not len(shard):
        return pa.table({"key": keys[:0], "value": keys[:0]})
    positions, values = find_entries(
        shard.to_struct_array()[0], keys, probes["digest"].to_numpy()
    )
    return pa.table({"key": keys.take(positions), "value": values})


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Map rules to verdicts and hosts to path lengths, dropping rules that cannot match a URL."""
    path = F.regexp_replace(valid_utf8_text("path"), "^(?=[^/])", "/")
    valid_rules = rules.select(
        _lowercase_ascii(valid_utf8_text("host")).alias("host"),
        path.alias("path"),
        "verdict",
    )
    valid_rules = valid_rules.where(
        "host RLIKE '^[^/?#]+$' AND NOT path RLIKE '[?#]' AND verdict IN ('allow', 'block')"
    )
    stack_expr = f"stack(2, host || path, verdict, null, host || '{_HOST_KEY_MARKER}', null, length(path))"
    return (
        valid_rules.selectExpr(f"{stack_expr} AS (key, verdict, path_length)")
        .groupBy("key")
        .agg(
            F.expr(
                "coalesce(max(verdict), array_join(collect_set(path_length), ',')) AS value"
            )
        )
    )


def _host_keys(max_labels: int) -> Column:
    """Build the lookup keys for a page's host and its parent domains."""
    num_labels = F.least(F.regexp_count("host", F.lit("[.]")) + 1, F.lit(max_labels))

    def build_domain_key(depth: Column) -> Column:
        domain = F.call_function("substring_index", "host", F.lit("."), -depth)
        return F.concat(domain, F.lit(_HOST_KEY_MARKER))

    return F.transform(F.sequence(F.lit(1), num_labels), build_domain_key)


def rule_keys() -> Column:
    """Build candidate rule keys from the prefixes of ``path`` at the lengths given in ``hosts``."""

    def build_keys_for_host(host: Column) -> Column:
        lengths = F.split(host.value, ",").cast("array<int>")
        prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
        domain = F.substring_index(host.key, _HOST_KEY_MARKER, 1)
        return F.transform(
            prefix_lengths, lambda length: F.concat(domain, F.left("path", length))
        )

    return F.flatten(F.transform("hosts", build_keys_for_host))
