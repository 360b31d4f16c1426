"""Tests for point-in-time URL blocklists, with a reference replay. All hosts are fictitious."""

from random import Random

from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from linklex.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.support import row_multiset, rows


def make_blocklist_df(spark, entries):
    df = spark.createDataFrame(
        entries, "pattern STRING, action STRING, dated_at INT, expires_at INT"
    )
    return df.withColumns(
        {name: timestamp_seconds(name) for name in ("dated_at", "expires_at")}
    )


def make_captures_df(spark, captures):
    df = spark.createDataFrame(captures, "url STRING, second INT")
    return df.withColumn("fetched_at", timestamp_seconds("second"))


def reference_blocklist_match(entries, host, path, as_of):
    """Return whether the URL was blocked at ``as_of``, and the most specific matching pattern."""
    state = {}
    sorted_entries = sorted(
        entries, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or float("inf"))
    )
    for pattern, action, dated_at, expires_at in sorted_entries:
        if dated_at <= as_of:
            state[pattern] = (
                action if expires_at is None or as_of < expires_at else "remove"
            )
    matches = []
    for pattern, action in state.items():
        pattern_host, *segments = pattern.split("/")
        path_matches = path.split("/")[1:][: len(segments)] == segments
        if f".{host}".endswith(f".{pattern_host}") and path_matches:
            matches += [(len(pattern_host), len(segments), action, pattern)] * (
                action != "remove"
            )
    *_, action, pattern = max(matches, default=(None, None))
    return action == "block", pattern


def test_builds_validity_intervals_from_history(spark):
    entries = [
        ("a.test", "block", 10, None),
        ("a.test", "block", 10, 12),
        ("HTTP://A.test./", " Remove", 20, None),
        ("*.a.test", "allow", 30, 35),
        ("a.test", "remove", 40, None),
        ("a.test", "block", 40, None),
        ("a.test/x/", "block", 5, 5),
        *[
            (None, "block", 1, None),
            ("/x", "block", 1, None),
            ("b.test", "block", None, None),
        ],
        *[("a.test", None, 15, None), ("a.test", "shrug", 15, None)],
    ]
    epoch_cols = map(unix_seconds, ["valid_from", "valid_to"])
    intervals_df = build_validity_intervals(make_blocklist_df(spark, entries)).select(
        "pattern", "action", *epoch_cols
    )
    assert sorted(rows(intervals_df), key=lambda row: row[2]) == [
        ("a.test", "block", 10, 20),
        ("a.test", "allow", 30, 35),
        ("a.test", "block", 40, None),
    ]


def test_handles_edge_case_captures_and_column_name_collisions(spark):
    blocklist_df = make_blocklist_df(
        spark, [("a.test", "block", 10, None), ("[::1]", "block", 10, None)]
    )
    blocked_urls = [
        "http://me:x@WWW.A.test.:80/p#f",
        "a.test",
        "a.test",
        " //a.test",
        "http://[::1]:8/",
    ]
    blocked_urls += ["http://" + "x." * 50_000 + "a.test" + "/y" * 50_000]
    allowed_urls = [
        None,
        "",
        "http://",
        "http://a.test@b.test/",
        "http://b.test/a.test",
        "http://ba.test",
    ]
    captures = [(url, 10) for url in blocked_urls + allowed_urls] + [
        ("a.test", 9),
        ("a.test", None),
    ]
    extra_cols = {name: lit(name) for name in ("row", "pattern", "latest", "blocked")}
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures).withColumns(extra_cols),
        blocklist_df.drop("expires_at"),
    )
    is_blocked = col("url").isin(blocked_urls) & (col("second") == 10)
    expected_df = make_captures_df(spark, captures).withColumns(
        {**extra_cols, "blocked": is_blocked.eqNullSafe(True)}
    )
    assert row_multiset(flagged_df.drop("listed_as", "listed_since")) == row_multiset(
        expected_df
    )


def test_normalizes_query_strings_percent_encoding_dot_segments_and_idn_hosts(spark):
    patterns = [
        "blog.test/?p=123",
        "shop.test/x?b=2&a=1",
        "a.test/bad",
        "Bücher.test",
        "c.test/%FF",
    ]
    blocked_urls = [
        "blog.test?p=123",
        "blog.test/?ref=x&p=%3123#top",
        "shop.test/x/?a=1&b=2",
    ]
    blocked_urls += [
        "a.test/x/../bad",
        "a.test/../../bad/./y",
        "%61.test/%62ad/100%",
        "c.test/%FF/y",
    ]
    blocked_urls += ["xn--bcher-kva.test", "www.BÜCHER.test./"]
    allowed_urls = [
        "blog.test",
        "blog.test/about",
        "blog.test/?p=1234",
        "blog.test/about?p=123",
    ]
    allowed_urls += [
        "blog.test/%3Fp=123",
        "shop.test/x?a=1",
        "a.test/bad/..",
        "a.test/bad%2Fx",
    ]
    allowed_urls += ["bucher.test", "c.test/%FE"]
    blocklist_df = make_blocklist_df(
        spark, [(pattern, "block", 0, None) for pattern in patterns]
    )
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [(url, 1) for url in blocked_urls + allowed_urls]),
        blocklist_df,
    )
    assert sorted(row.url for row in flagged_df.collect() if row.blocked) == sorted(
        blocked_urls
    )


def test_handles_empty_blocklist_or_captures(spark):
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [("a.test", 1)]), make_blocklist_df(spark, [])
    )
    assert rows(flagged_df.select("blocked", "listed_as", "listed_since")) == [
        (False, None, None)
    ]
    blocklist_df = make_blocklist_df(spark, [("a.test", "block", 0, None)])
    assert flag_blocked_captures(make_captures_df(spark, []), blocklist_df).isEmpty()
