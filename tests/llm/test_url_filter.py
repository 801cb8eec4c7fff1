"""Check URL verdicts from the hash index against a brute-force scan of all rules."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tarnhouse.llm import jobs
from tarnhouse.llm.url_filter import build_index, classify_urls, probe
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, create_df, get_query_plan

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def brute_force_match_url(url, rules):
    _, _, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(domain + (path_prefix or "")),
            verdict,
            len(domain),
            domain.lower() + (path_prefix or ""),
        )
        for domain, path_prefix, verdict in rules
        if domain and verdict
        if f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(path_prefix or "")
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "options", [{}, {"entries_per_shard": 10, "max_shipped_bytes": 0}]
)
def test_verdicts_match_brute_force_for_both_index_distribution_modes(spark, options):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "B", "ab", "é", "org"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/X", "/é", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (generate_host(3), generate_path(2), rng.choice(["allow", "block"]))
        for _ in range(70)
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "allow"),
        ("c", None, "allow"),
        ("a", "/", None),
    ]
    urls = [
        f"https://{generate_host(4)}{generate_path(3)}{rng.choice(['', '?/x', '#/x'])}"
        for _ in range(600)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://c:80/",
        "x://É.C",
        "x?u=y://c/",
        f"x://{'a.' * 50_000}c/",
    ]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    index = build_index(create_df(spark, RULES_SCHEMA, rules), **options)
    assert index.is_shipped == (not options) == (len(index.files) == 1)
    verdicts_df = classify_urls(
        add_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages)),
        index,
        default="block",
    )
    assert to_multiset(verdicts_df) == to_multiset(
        [(page_id, *brute_force_match_url(url, rules)) for page_id, url in pages]
    )
    assert "Exchange" not in get_query_plan(verdicts_df)


def test_probe_resolves_hash_collisions_by_comparing_keys():
    entries = pa.record_batch({"digest": [-4, 7, 7, 7], "key": ["a", "b", "c", "d"]})
    query_indices, matches = probe(
        entries, np.array([7, 7, -4, 9]), pa.array(["other", "d", "a", "a"])
    )
    assert query_indices.tolist() == [1, 2] and matches["key"].to_pylist() == ["d", "a"]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(SparkRuntimeException, match="Unknown verdict deny"):
        build_index(create_df(spark, RULES_SCHEMA, [("a", "/", "deny")]))


def test_empty_tables(spark):
    index = build_index(create_df(spark, RULES_SCHEMA, []))
    [page] = classify_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "x://a/")]), index
    ).collect()
    assert page == (1, "a", "/", None, "allow")
    assert classify_urls(create_df(spark, PAGES_SCHEMA, []), index).isEmpty()


def test_job_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = Path(jobs.__file__).with_name("sql").joinpath("url_verdicts.sql").read_text()
    assert_matches_sql(jobs.url_verdicts(spark, data_dir), data_dir, sql)
