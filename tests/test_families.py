"""Families of error messages and connected components. Messages are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from chaosledger import entrypoints as ep
from chaosledger.operators.families import ERROR_FAMILIES_SQL, error_families
from chaosledger.plans.components import connected
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = ep.error_families(spark, folder)
    assert got.count() > 0
    assert_same(got, duckdb_over(folder), ERROR_FAMILIES_SQL)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (1, 2), (2, 1)]
    found = connected(spark.createDataFrame(links, "a int, b int"))
    groups = {}
    for r in found.collect():
        groups.setdefault(r.component, []).append(r.id)
    assert all(c in members for c, members in groups.items())
    assert sorted(map(sorted, groups.values())) == [[1, 2], [7, *range(20, 60)], [*range(100, 161)]]
    assert connected(spark.createDataFrame([], "a int, b int")).count() == 0


def plain_families(runs, share):
    """The same by comparing every message with every family."""
    words = {m: set(w.upper() for w in re.findall(r"[^\W\d_]+", m)) for _, m, _ in runs}
    groups = []
    for m, w in words.items():
        near = [g for g in groups if any(
            w == words[o] or len(w & words[o]) / max(1, len(w | words[o])) >= share for o in g)]
        groups = [g for g in groups if g not in near] + [{m}.union(*near)]
    out = []
    for g in groups:
        rows = [r for r in runs if r[1] in g]
        counts = {m: sum(r[1] == m for r in rows) for m in g}
        out.append((min(g, key=lambda m: (-counts[m], m)), len(g), len(rows), len({r[0] for r in rows}), sum(r[2] for r in rows)))
    return sorted(out)


def found_families(spark, runs, share):
    df = spark.createDataFrame(runs, "app_id int, error_message string, duration_ms int").withColumn("status", F.lit("failed"))
    return sorted(map(tuple, error_families(df, share).collect()))


@pytest.mark.parametrize("share", [0.3, 0.7, 1.0])
def test_matches_comparing_every_pair(spark, share):
    draw = random.Random(8)
    vocabulary = "pod node disk net io cpu mem pool queue lag über STRASSE straße éa 日本".split()
    runs = []
    for _ in range(120):
        text = " ".join(draw.sample(vocabulary[:draw.choice([4, 15])], draw.randint(1, 4)))
        runs.append((draw.randint(1, 5), f"{text} {draw.randint(1, 2)}", draw.randint(1, 99)))
    # A family that grows by one word of ten at a time, and one with three changing words of twenty.
    letters = "abcdefghijklmnopqrstuvwxyz"
    runs += [(1, " ".join(f"chain{c}" for c in letters[i:i + 10]), 5) for i in range(12)]
    runs += [(2, " ".join([f"fixed{c}" for c in letters[:17]] + [f"free{draw.choice(letters)}" for _ in range(3)]), 5) for i in range(12)]
    assert found_families(spark, runs, share) == plain_families(runs, share)


def test_messages_without_letters_and_exactly_enough_words(spark):
    runs = [(1, "", 1), (2, "503: 12!", 2), (3, "a b c d e f g", 3), (3, "A, b c d e f g h\ni j 9", 4),
            (3, "k l m n o p q", 5), (4, "k l m n o p r s t u", 6)]
    assert found_families(spark, runs, 0.7) == [
        ("", 2, 2, 2, 3), ("A, b c d e f g h\ni j 9", 2, 2, 1, 7), ("k l m n o p q", 1, 1, 1, 5), ("k l m n o p r s t u", 1, 1, 1, 6)]
    assert found_families(spark, runs[:0], 0.7) == []
