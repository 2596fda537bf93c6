import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from payweir.llm import queries, url_filter
from payweir.sources.tables import create_local_dataframe
from tests.comparison import assert_same_table
from tests.llm.made_up import (
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        make_documents_df(spark, urls, "page_id bigint, url string")
    )
    rules_df = make_documents_df(
        spark, rules, "host string, path string, verdict string"
    )
    return collect_sorted_rows(
        url_filter.apply_url_rules(pages_df, rules_df, **options), *COLUMNS
    )


def reference_verdict(page_id: int, url: str | None, rules) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = re.sub(
        "[A-Z]", lambda match: match[0].lower(), host_and_path.partition("/")[0]
    )
    path = host_and_path[len(host) :]
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("executors_share", [2**30, 2_000])
def test_mapped_and_partitioned_shards_match_brute_force(
    executors_share, strained_spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", executors_share)
    monkeypatch.setattr(url_filter, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(url_filter, "PROBES_PER_TASK", 50)
    rng = random.Random(1)

    def generate_host(labels) -> str:
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("ab/é😀", k=rng.randint(0, 4)))

    rules = [
        (
            generate_host(["a", "ba", "org"]),
            generate_path(),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    labels, suffixes = ["a", "BA", "org", "xorg", "É", ""], ["", "?/a", "#b"]
    urls = [
        f"https://{generate_host(labels)}{generate_path()}{rng.choice(suffixes)}"
        for _ in range(1_000)
    ]
    urls += [
        None,
        "",
        "org/a",
        "://org",
        "x://org?a://a/",
        "x://org:80/",
        "x://" + "a." * 50_000 + "org/",
    ]
    expected = sort_rows(reference_verdict(*page, rules) for page in enumerate(urls))
    assert collect_url_verdicts(strained_spark, urls, rules) == expected


def test_hash_collisions_are_resolved_by_comparing_keys():
    shard = pa.scalar(
        {
            "digest": [3, 7, 7],
            "key": ["a/", "b/", "c/"],
            "value": ["allow", "allow", "block"],
        }
    )
    keys = pa.array(["c/", "z/", "z/", "a/"])
    digests = np.array([7, 7, 9, 3])
    positions, values = url_filter.find_entries(shard, keys, digests)
    assert (positions.tolist(), values.to_pylist()) == ([0, 3], ["block", "allow"])


def test_rules_for_unrelated_hosts_add_no_lookup_keys(spark):
    rules = [("other.test", "/" + "x" * length, "block") for length in range(299)]
    rules += [("own.test", "/xx", "block"), ("test", "", "allow")]
    rules_df = make_documents_df(
        spark, rules, "host string, path string, verdict string"
    )
    index = url_filter.DigestIndex(url_filter._build_index_entries(rules_df))
    page_df = create_local_dataframe(
        spark, [("www.own.test", "/" + "x" * 99)], "host string, path string"
    )
    with_hosts_df = index.with_entries(
        page_df, url_filter._host_keys(index.max_labels), "hosts"
    )
    assert with_hosts_df.select(url_filter.rule_keys()).first()[0] == [
        "test",
        "own.test/xx",
    ]


def test_handles_incomplete_rules_and_duplicate_pages(spark):
    rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("b", "/", None),
        ("A", None, "allow"),
    ]
    pages = [(None, "x://a"), (1, "x://b/"), (1, "x://b/")]
    expected = [(1, "b", "/", None, "block")] * 2 + [(None, "a", "", "a", "allow")]
    assert collect_url_verdicts(spark, pages, rules, default="block") == expected


def test_handles_empty_inputs(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, ["x://a/"], []) == [(0, "a", "/", None, "allow")]


def test_parses_common_blocklist_formats(spark):
    # Synthetic blocklist covering several common formats.
    lines = [
        "a.test",
        " 0.0.0.0 b.test # ads",
        "https://c.test/x?y",
        "*.d.test",
        "10.1.2.3 # lab",
    ]
    lines_df = create_local_dataframe(
        spark, zip([*lines, "# comment", "", None]), "value string"
    )
    assert url_filter.parse_url_rules(lines_df).select("host", "path").collect() == [
        ("a.test", ""),
        ("b.test", ""),
        ("c.test", "/x"),
        ("d.test", ""),
        ("10.1.2.3", ""),
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, sample_dir), expected)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    pages = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "url"
    )
    expected = sort_rows(reference_verdict(*page, queries.URL_RULES) for page in pages)
    assert collect_sorted_rows(queries.url_verdicts(spark, sample_dir)) == expected
