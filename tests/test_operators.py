"""Tests comparing generic operators to brute-force results, with and without skew handling."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, collect_list, greatest, isnotnull, lit

from tallyhaul.operators import checks, components, skew
from tallyhaul.operators.bounded import collect_at_most
from tallyhaul.operators.changes import diff_snapshots, upsert
from tallyhaul.operators.dedup import flag_duplicates, keep_first, keep_last
from tallyhaul.operators.near_match import nearest_within_one_edit
from tallyhaul.operators.ordering import (
    GroupSum,
    PrecedingLastValue,
    PrecedingSum,
    add_running_aggregates,
    add_global_running_aggregates,
)
from tallyhaul.operators.quantiles import compute_exact_quantiles
from tallyhaul.operators.rules import (
    ValidationRule,
    apply_rules,
    exclude_rejected,
    first_error,
    rejected_rows,
)
from tallyhaul.operators.temporal import as_of_join
from tests.awkward import frame
from tests.compare import assert_rows

SKEWED_SCHEMA = "key string, position bigint, value bigint"


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return skewed rows: about 50% share one hot key and about 20% have a null key."""
    rng = random.Random(0)
    keys = ["hot"] * 25 + [None] * 10 + list("abcdefghijklmno")
    positions = rng.sample(range(-1000, 1000), 600)
    return [
        (rng.choice(keys), position, rng.choice([None, *range(9)]))
        for position in positions
    ]


def test_hot_keys_are_salted_in_proportion_to_frequency(strained, skewed):
    df = frame(strained, skewed, SKEWED_SCHEMA)
    hot_keys = skew.HotKeys.find(df, ["key"])
    salt_buckets = hot_keys.spread(df).groupBy(*hot_keys.sliced_keys).count().collect()
    keys = [row.key for row in salt_buckets]
    assert keys.count("hot") > keys.count(None) > keys.count("a") == 1
    assert max(row["count"] for row in salt_buckets) < len(skewed) / 16


def test_small_tables_have_no_hot_keys(spark, skewed):
    assert not skew.HotKeys.find(frame(spark, skewed, SKEWED_SCHEMA), ["key"])


def test_sampling_detects_hot_key_in_large_table(spark):
    df = spark.range(300_000).select(greatest("id", lit(100_000)).alias("key"))
    hot_keys = skew.HotKeys.find(df, ["key"])
    assert_rows(df.filter(hot_keys.is_hot).distinct(), [(100_000,)])


def test_salt_bucket_count_is_bounded_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    hot_keys = skew.HotKeys.find(
        session.range(100_000).select(lit("a").alias("key")), ["key"]
    )
    assert 4 <= sum(hot_keys.slices.values()) <= 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    skewed_df = frame(strained, skewed, SKEWED_SCHEMA)
    small_df = frame(
        strained, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, extra int"
    )
    assert_rows(
        skew.salted_join(skewed_df, small_df, ["key"], how),
        skewed_df.join(small_df, "key", how).collect(),
    )


def test_salted_join_rejects_join_types_that_would_duplicate_rows(spark, skewed):
    df = frame(spark, skewed, SKEWED_SCHEMA)
    with pytest.raises(ValueError, match="more than once"):
        skew.salted_join(df, df, ["key"], "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_lookup_join_broadcasts_only_within_row_limit(
    strained, skewed, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", limit)
    lookup_df = frame(strained, [("hot",), ("a",)], "key string")
    joined_df = skew.lookup_join(
        frame(strained, skewed, SKEWED_SCHEMA), lookup_df, ["key"]
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_rows(joined_df, [row for row in skewed if row[0] in ("hot", "a")])
    assert_rows(
        skew.lookup_join(
            frame(strained, skewed, SKEWED_SCHEMA), lookup_df, ["key"], "left"
        ),
        skewed,
    )


def compute_running_values(rows: list[tuple], is_same_group) -> list[tuple]:
    result = []
    for row in rows:
        group = sorted(
            r[1:] for r in rows if is_same_group(r, row) and r[2] is not None
        )
        preceding = [value for position, value in group if position < row[1]]
        last_value = preceding[-1] if preceding else None
        result.append(
            (*row, sum(preceding), last_value, sum(value for _, value in group))
        )
    return result


def make_measures() -> dict:
    value = col("value")
    return {
        "before": PrecedingSum(value),
        "last": PrecedingLastValue(value),
        "all": GroupSum(value),
    }


def test_running_aggregates_match_brute_force(session, skewed):
    result_df = add_running_aggregates(
        frame(session, skewed, SKEWED_SCHEMA), ["key"], ["position"], make_measures()
    )
    assert_rows(result_df, compute_running_values(skewed, lambda a, b: a[0] == b[0]))


def test_global_running_aggregates_match_brute_force(spark, skewed):
    result_df = add_global_running_aggregates(
        frame(spark, skewed, SKEWED_SCHEMA), ["position"], make_measures()
    )
    assert_rows(result_df, compute_running_values(skewed, lambda a, b: True))


def test_quantiles_are_exact(session, skewed):
    df = frame(session, skewed, SKEWED_SCHEMA).dropna(subset="value")
    histogram_df = df.groupBy("key", "value").count()
    percentiles = {"median": 50, "tail": 95}
    expected = []
    for key in {row[0] for row in skewed}:
        values = sorted(
            row[2] for row in skewed if row[0] == key and row[2] is not None
        )
        indices = [
            math.ceil(len(values) * percentile / 100) - 1
            for percentile in percentiles.values()
        ]
        expected.append((key, len(values), *(values[index] for index in indices)))
    assert_rows(
        compute_exact_quantiles(histogram_df, ["key"], "value", percentiles), expected
    )


def test_keep_first_and_keep_last_preserve_entire_rows(spark, skewed):
    df = frame(spark, skewed, SKEWED_SCHEMA)
    sorted_rows = sorted(skewed, key=lambda row: row[1])
    assert_rows(
        keep_last(df, ["key"], "position"), {r[0]: r for r in sorted_rows}.values()
    )
    assert_rows(
        keep_first(df, ["key"], "position"),
        {r[0]: r for r in sorted_rows[::-1]}.values(),
    )


def test_duplicates_are_flagged_only_after_first_eligible_row(session):
    df = frame(
        session, [("k", 1, None), ("k", 2, 5), ("k", 3, 5), ("j", 4, 5)], SKEWED_SCHEMA
    )
    flagged_df = flag_duplicates(df, ["key"], "position", isnotnull("value"), "repeat")
    assert_rows(flagged_df.filter("repeat").select("position"), [(3,)])


def test_as_of_join_matches_brute_force(session, skewed):
    history = skewed[::7]
    facts = [(key, position) for key, position, _ in skewed] * 2 + [
        ("hot", None),
        ("other", 0),
    ]
    expected = []
    for key, as_of in facts:
        is_joinable = key is not None and as_of is not None
        candidates = [
            row[1:]
            for row in history
            if is_joinable and row[0] == key and row[1] <= as_of
        ]
        expected.append((key, as_of, max(candidates, default=(None, None))[1]))
    input_dfs = frame(session, facts, "key string, at bigint"), frame(
        session, history, SKEWED_SCHEMA
    )
    assert_rows(as_of_join(*input_dfs, ["key"], "at", "position"), expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_nearest_within_one_edit_matches_brute_force(spark):
    short_texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("ab😀", repeat=length)
    ]
    texts = short_texts + ["x" * 62 + text for text in short_texts[:13]]
    candidates = [
        (text, f"{n:03}")
        for n, text in enumerate(random.Random(0).choices(texts, k=40))
    ]
    expected = []
    for text in texts:
        matches = [
            (d, label)
            for candidate, label in candidates
            if (d := edit_distance(text, candidate)) <= 1
        ]
        expected.append((text, len(matches), *min(matches, default=(None, None))[::-1]))
    probes_df = frame(spark, [(text,) for text in texts], "text string")
    candidates_df = frame(spark, candidates, "text string, label string")
    assert_rows(nearest_within_one_edit(probes_df, candidates_df), expected)


def assert_components(spark, edges: list[tuple]) -> None:
    expected: list[frozenset] = []
    for edge in (set(edge) for edge in edges if len(set(edge) - {None}) == 2):
        merged = frozenset(edge).union(*(group for group in expected if group & edge))
        expected = [merged, *(group for group in expected if not group & edge)]
    components_df = components.connected_components(
        frame(spark, edges, "a string, b string")
    )
    groups = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in groups) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in groups)


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    rng = random.Random(0)
    chain = [(f"c{n}", f"c{n + 1}") for n in range(60)]
    star = [("hub", f"s{n}") for n in range(60)]
    random_edges = [
        (f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(50)
    ]
    return [
        *chain,
        *star,
        *star[:3],
        *random_edges,
        ("alone", "alone"),
        ("x", None),
        ("", "😀"),
    ]


def test_connected_components_match_brute_force(spark, edges):
    assert_components(spark, edges)
    assert_components(spark, [])


def test_connected_components_with_small_arrow_batches(spark, edges, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    assert_components(session, edges)


def test_upsert_and_diff_use_null_safe_equality(spark):
    old_df = frame(
        spark, [(1, None), (2, None), (3, "a"), (4, "a")], "id int, text string"
    )
    new_df = frame(
        spark, [(1, None), (2, "a"), (3, None), (5, None)], "id int, text string"
    )
    expected = [(1, None, "unchanged"), (2, "a", "updated"), (3, None, "updated")]
    expected += [(4, "a", "unchanged"), (5, None, "inserted")]
    assert_rows(upsert(old_df, new_df, ["id"], ["text"]), expected)
    diff_df = diff_snapshots(old_df, new_df, ["id"], ["text"]).select(
        "id", "change_type"
    )
    assert_rows(diff_df, [(2, "changed"), (3, "changed"), (4, "removed"), (5, "added")])


def test_first_failed_rule_determines_rejection_reason(spark):
    df = frame(spark, [(1, None), (2, 7), (3, 70), (4, 2)], "row int, n int")
    n = col("n")
    rules = [
        ValidationRule("HUGE", n > 10, lit("huge")),
        ValidationRule("BIG", n > 5, lit("big")),
    ]
    rejected_df = rejected_rows(apply_rules(df, rules))
    assert_rows(rejected_df, [(2, 7, "BIG", "big"), (3, 70, "HUGE", "huge")])
    assert_rows(rejected_df.agg(first_error("row")), [("big",)])
    assert_rows(exclude_rejected(df, rejected_df, ["row"]), [(1, None), (4, 2)])


def test_violations_are_counted_per_check(spark):
    rows = [("a", 1), ("a", -1), (None, None), (None, 2), ("😀😀", 0), ("abc", 0)]
    df = frame(spark, rows, "id string, n int")
    all_checks = [
        checks.not_null("id", "n"),
        checks.unique("id"),
        checks.max_lengths({"id": 2}),
    ]
    all_checks += [
        checks.holds("not_negative", col("n") >= 0),
        checks.holds("ok", lit(True)),
    ]
    violations_df = checks.evaluate_checks(df, all_checks).select(
        "check_name", "violations"
    )
    expected = {"not_null": 2, "unique": 1, "width": 1, "not_negative": 1, "ok": 0}
    assert_rows(violations_df, expected.items())
    assert_rows(checks.find_duplicate_keys(df, ["id"]), [("a", 2)])
    with pytest.raises(checks.CheckFailed, match=r"things failed .* unique \(1 rows\)"):
        checks.enforce_checks(df, all_checks, "things")


def test_collect_at_most_raises_when_limit_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
