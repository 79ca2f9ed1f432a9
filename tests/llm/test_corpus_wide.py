"""Operators that judge each row by the whole table: shared lines, importance
resampling and whitening, against plain Python on small rows. All texts and
vectors are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from chaosledger.llm import line_dedup, resampling, whitening

TEXTS = "doc_id bigint, text string, line string, row int"


def shared_line_rows() -> list[tuple]:
    """Texts of few lines that many share, with repeats inside a text, odd
    white space, and rows that repeat an id or have none."""
    draw = random.Random(3)
    lines = [f"Line {i} that is long enough to be compared with others" for i in range(12)]
    lines += ["short", "", " \t ", "x" * 39, "é" * 40, "  " + lines[0].upper() + "\r", lines[1] + " "]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randrange(1, 9)))) for i in range(60)]
    rows += [(60, lines[2]), (60, lines[2] + "\n" + lines[3]), (60, lines[2]), (None, lines[3]), (None, lines[2]),
             (61, None), (62, ""), (63, "\n".join([lines[4]] * 3000)), (-5, lines[5] + "\n")]
    rows += [(100 + i, lines[6]) for i in range(300)]
    return rows


def without_shared_lines(rows: list[tuple], min_docs: int) -> list[tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    rank = lambda doc_id: -math.inf if doc_id is None else doc_id
    docs: dict[str, set] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs.setdefault(key(line), set()).add(rank(doc_id))
    shared = {k for k, ids in docs.items() if len(k) >= 40 and len(ids) >= min_docs}
    return [(doc_id, "\n".join(x for x in (text or "").split("\n")
                               if key(x) not in shared or rank(doc_id) == max(docs[key(x)]))) for doc_id, text in rows]


def test_shared_lines_stay_in_the_newest_document(spark):
    rows = shared_line_rows()
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], TEXTS).repartition(3)
    got = line_dedup.drop_repeated_lines(docs, 40, 5)
    assert got.columns == docs.columns
    order = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.text or "") for r in got.collect()), key=order) == sorted(
        without_shared_lines(rows, 5), key=order)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_line_may_fill_whole_partitions():
    """The counts of a line that goes on in other partitions come from outside."""
    places = [(b"a", 1, 9, 0), (b"a", 1, 9, 4), (b"a", 1, 8, 0), (b"b", 1, 7, 1), (b"b", 1, 6, 2), (b"b", 1, 5, 3)]
    assert list(line_dedup.repeats(iter(places), {b"a": (9, 2)}, 2)) == [[1, 8, 0], [1, 6, 2], [1, 5, 3]]
    assert list(line_dedup.repeats(iter(places), {b"a": (20, 7)}, 4)) == [[1, 9, 0], [1, 9, 4], [1, 8, 0]]
    assert list(line_dedup.repeats(iter(places), {}, 3)) == [[1, 6, 2], [1, 5, 3]]


def test_bitmaps_keep_all_other_lines():
    text = "a\nb\nc\nd\ne"
    assert line_dedup.kept_lines(text, line_dedup.keep_bitmap([1, 3])) == (5, ["a", "c", "e"])
    assert line_dedup.kept_lines(None, None) == (1, [""])


def features(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 16)
    draw = random.Random(8)
    words = ["River", "stone42", "naïve", "ÉTÉ", "light", "don't", "a_b", "漢字", "x" * 60, "--"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(40)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\x00\x7f \n"), (None, "river " * 30), (7, rows[7][1])]
    target = [("river river light",), ("stone42 River light",), (None,), ("",)]
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], TEXTS).repartition(3)
    got = resampling.resample(docs, spark.createDataFrame(target, "text string"), percent=20, min_words=12, buckets=50)

    bucket = lambda f: zlib.crc32(f.encode()) % 50
    source = Counter(bucket(f) for _, t in rows for f in features(t))
    wanted = Counter(bucket(f) for t, in target for f in features(t))
    n_source, n_wanted = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (n_source + 50) / ((source[b] + 1) * (n_wanted + 50))))
            for b in range(50)]
    want = []
    for doc_id, text in rows:
        found = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        want.append([doc_id, len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    enough = [r for r in want if r[1] >= 3 * 12 - 3]
    enough.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(enough[:len(enough) * 20 // 100], 1):
        row[4] = rank
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(map(tuple, want), key=order)


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert resampling.resample(empty, empty).count() == 0
    one = spark.createDataFrame([(1, "word " * 25, None, None)], TEXTS)
    assert [r.rank for r in resampling.resample(one, empty, percent=100).collect()] == [1]


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((80, 6)) * [9, 5, 3, 1, 0.5, 0.1]).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200 + i, vectors[0]) for i in range(30)]
    rows += [(300, vectors[1][:4]), (301, [-0.0] * 6), (None, vectors[2]), (302, vectors[2])]
    odd = [(400, None), (401, [1.0, None]), (402, [math.nan] * 6), (403, [math.inf] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, "a") for i, v in rows + odd], "vec_id bigint, embedding array<double>, x string")
    got = whitening.whiten(table.repartition(5), "vec_id", "embedding").collect()

    x = {i: [math.floor(256 * c) for c in v + [0.0] * (6 - len(v))] for i, v in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    spread = centred.T @ centred / n
    values, axes = (a[..., ::-1][..., :4] for a in np.linalg.eigh(spread))
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in x for c in (1, 2, 3, 4)} and len(got) == 4 * len(rows)
    signs = {}
    for r in got:
        k = r.component - 1
        place = (np.array(x[r.vec_id]) - total / n) @ axes[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, math.copysign(1, place * r.whitened))
        assert r.whitened == pytest.approx(sign * place, abs=1e-9)
        assert r.n == n and r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x[r.vec_id], total))
        assert r.explained == pytest.approx(values[k] / np.trace(spread)) and r.identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), "vec_id", "embedding").count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [4.0, 1.0])], schema), "vec_id", "embedding")
    assert sorted((r.component, abs(r.whitened), r.explained) for r in flat.collect()) == [(1, 1.0, 1.0)] * 2
    large = whitening.whiten(spark.createDataFrame([(1, [3e12]), (2, [-3e12])], schema), "vec_id", "embedding").collect()
    assert len({r.deviation for r in large}) == 1 and large[0].deviation > 2 ** 63


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 5, 5, 5], [1e6, 1, 0.99, 0.98, 0.97, 0.96, 0.95], [4, 2, 0, 0, 0], [3]])
def test_no_eigenvalue_is_missed(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    values, axes = whitening.leading_components(matrix, 4)
    assert values == pytest.approx([v for v in spectrum if v][:4], rel=1e-9)
    assert np.abs(matrix @ axes - axes * values).max() <= 1e-13 * spectrum[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() <= 1e-13
