"""The text operators on small rows, against brute force, exact round trips
and held-out accuracy. All texts and labels are made up for the tests."""

import hashlib
import itertools
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chaosledger.llm import (bpe, fingerprints, lattice, line_rules, mixing, quality, sharding,
                             simhash, toxicity, url_trust)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, kept string"
WORDS = ["river", "stone", "light", "garden", "window", "paper", "winter", "music", "road", "bread"]


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.randrange(40)}" for _ in range(n)) + "."


def rows() -> list[tuple]:
    """Plain texts, copies, near copies, and odd rows; the last two columns
    clash with names that operators use."""
    texts = [prose(i) for i in range(40)] + [prose(1)] * 12 + [prose(2) + " end", None, "", " \n ", "one"]
    texts.append("x" * 5000 + " " + prose(3, 3000))
    out = [(i, t, None if i == 7 else "en", f"s{i % 3}", None, 0.5, "no") for i, t in enumerate(texts)]
    return [*out, out[5], out[5], (None, prose(90), "en", "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_gapless_and_keep_links(docs):
    nodes = docs.select(F.monotonically_increasing_id().alias("node"), "text",
                        F.array(F.xxhash64(F.coalesce("text", F.lit("")))).alias("links")).checkpoint()
    got = sharding.balanced_shards(nodes, 4).collect()
    assert len(got) == len(rows())
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    copies = {r.shard for r in got if r.text == prose(1)}
    assert len(copies) == 1
    assert sharding.balanced_shards(nodes.limit(0), 4).count() == 0


def test_groups_swap_between_full_shards(spark):
    """Every document has copies, so no shard ever has free places."""
    nodes = spark.range(4000).select(F.col("id").alias("node"), F.array(F.floor(F.col("id") / 5)).alias("links"))
    got = sharding.balanced_shards(nodes, 8).collect()
    assert sorted(r.node for r in got) == list(range(4000))
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(8) for i in range(500)]
    shard = {r.node: r.shard for r in got}
    together = sum(len({shard[5 * g + i] for i in range(5)}) == 1 for g in range(800))
    assert together >= 0.95 * 800


def test_digest_order_and_edits(docs):
    got = {(r.doc_id, r.edited_sha256): r for r in fingerprints.compare_with_next(docs).collect()}
    order = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in rows()), key=lambda r: (-r[0], r[1]))
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        new = fingerprints.edited(text, following)
        row = got[(doc_id if doc_id >= 0 else None, hashlib.sha256(new.encode()).hexdigest())]
        assert row.n_chars == len(text) and row.fingerprint == fingerprints.digest(text).hex()
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert fingerprints.likeness(fingerprints.digest(""), fingerprints.digest(None)) == 1


def test_unrelated_texts_are_less_alike_than_edited_ones():
    draw = random.Random(9)
    for words in (6, 80, 2000):
        texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(words)) for _ in range(8)]
        digests = [fingerprints.digest(t) for t in texts]
        unrelated = [fingerprints.likeness(a, b) for a, b in itertools.combinations(digests, 2)]
        changed = [fingerprints.likeness(d, fingerprints.digest(t.replace(t.split()[2], "edited"))) for t, d in zip(texts, digests)]
        assert max(unrelated) < min(changed) - 0.1 and max(unrelated) < 0.7


def labelled(spark, label):
    """Texts with a marked word have label 1."""
    texts = [(i, prose(i, 30) + (" vile" if i % 3 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    return docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias(label))


def test_toxicity_finds_held_out_texts(spark, empty):
    docs, labels = labelled(spark, "toxic")
    model = toxicity.learn(docs, labels)
    new = spark.createDataFrame([(1, prose(999, 30) + " vile"), (2, prose(998, 30)), (3, None), (4, "")],
                                "doc_id bigint, text string")
    assert [r.s >= 0.7 for r in toxicity.score(new, model, "s").orderBy("doc_id").collect()] == [True, False, False, False]
    assert toxicity.drop_toxic(empty, labels).columns == empty.columns


def test_swapped_terms_keep_a_group_neutral(spark):
    """A group is named in most toxic texts and few others; with the penalty
    its own name weighs less."""
    texts = [(f"{prose(i, 8)} {'vile' if i % 2 else 'kind'} {'women' if i % 2 or i % 10 == 0 else 'people'}", float(i % 2))
             for i in range(200)]
    sample = spark.createDataFrame(texts, "text string, label double")
    number = toxicity.HashedWords(toxicity.BITS, toxicity.BEGINNING)(["women"]).pop()
    fair = toxicity.train(sample)[1].get(number, 0.0)
    default = toxicity.fit.__defaults__
    try:
        toxicity.fit.__defaults__ = (0.0, *default[1:])
        plain = toxicity.train(sample)[1].get(number, 0.0)
    finally:
        toxicity.fit.__defaults__ = default
    assert plain > 0 and abs(fair) < plain / 2


def test_quality_model_holds_for_new_texts(spark):
    """Good texts are prose; bad ones repeat a few words."""
    text = lambda i: prose(i, 60) if i % 2 else " ".join(prose(i, 4).split() * 15)
    rows = [(i, text(i), float(i % 2)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id bigint, text string, label double")
    trained = quality.train(docs.filter("doc_id < 300").select("text", "label"))
    got = {r.doc_id: r.s for r in quality.score(docs.filter("doc_id >= 300").drop("label"), trained, "s").collect()}
    assert sum((got[i] >= 0.7) == bool(i % 2) for i in range(300, 400)) >= 95
    assert got[1000] == got[1001] and 0 <= got[1000] <= 1


def test_factorisation_machine_matches_its_pairs():
    model = (0.5, quality.np.arange(4.0), quality.np.array([[1.0, 2, 3, 4], [0, 1, 0, 1]]))
    places, x = [0, 2, 3], [1.0, 0.5, 2.0]
    pairs = sum(model[2][:, places[i]] @ model[2][:, places[j]] * x[i] * x[j]
                for i, j in itertools.combinations(range(3), 2))
    alone = sum(model[1][p] * v for p, v in zip(places, x))
    assert quality.value(model, places, x) == pytest.approx(0.5 + alone + pairs)
    assert quality.features(quality.HashedWords(quality.WORD_BITS, None), None) == ([quality.WIDTH - 1], [1.0])


def test_urls_and_rules(spark):
    link = '<a href="/menu">m</a>'
    pages = [(1, "https://A.Example.com/de/x?q#f", link), (2, "http://b.example.net/en/1", link),
             (3, "http://b.example.net/fr/", None), (4, None, None), (5, "no url", ""), (6, "x://org/fr/", link),
             (7, "http://new.site/a#b", ""), (8, "http://notexample.com/de/", ""), (9, "http://k.net", "")]
    got = {r.page_id: tuple(r)[1:] for r in url_trust.judge(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[1] == ("a.example.com", "/de/x", "example.com/de/", "block")
    assert got[2] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert got[3][2:] == ("net/", "block") and got[6][2:] == ("org/fr/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[7] == ("new.site", "/a", None, "allow") and got[8][2] is None and got[9][2] is None


def test_links_in_any_case_and_quoting(spark):
    html = """<A HREF='http://One.net/x'>1</A> <a class=m href=//two.net/y>2</a> <a
        title="t"href = " http://three.net/ ">3</a> <a data-href="http://no.net/">4</a> <a href="">5</a>"""
    pages = spark.createDataFrame([("h.org", html)], "host string, html string")
    assert {r.target for r in url_trust.host_links(pages).collect()} == {"one.net", "two.net", "three.net"}


def test_scores_equal_page_rank(spark):
    draw = random.Random(7)
    links = {(f"h{draw.randrange(12)}", f"h{draw.randrange(12)}"): draw.randrange(1, 5) for _ in range(40)}
    links |= {("hub", f"h{i}"): 1 for i in range(12)}
    links = {k: w for k, w in links.items() if k[0] != k[1]}
    given = {"h1": (2.0, 0.0), "h2": (1.0, 3.0), "hub": (0.0, 1.0)}
    nodes = {n for pair in links for n in pair} | set(given)
    want = {n: [] for n in nodes}
    for kind, (a, b) in enumerate(((0, 1), (1, 0))):
        start = {n: given.get(n, (0, 0))[kind] / sum(g[kind] for g in given.values()) for n in nodes}
        out = {n: sum(w for k, w in links.items() if k[a] == n) for n in nodes}
        scores = dict(start)
        for _ in range(200):
            scores = {n: 0.15 * start[n] + 0.85 * sum(scores[k[a]] * w / out[k[a]] for k, w in links.items() if k[b] == n)
                      for n in nodes}
        for n in nodes:
            want[n].append(scores[n])
    got = url_trust.spread(spark.createDataFrame([(*k, w) for k, w in links.items()], "source string, target string, weight int"),
                           spark.createDataFrame([(n, *g) for n, g in given.items()], "node string, trust double, distrust double"), 1e-6)
    found = {r.node: [r.trust, r.distrust] for r in got.collect()}
    assert all(found.get(n, [0, 0]) == pytest.approx(want[n], rel=1e-4) for n in nodes)


def test_pages_without_evidence_are_allowed(spark, empty):
    """Equal menus tie no hosts together; a blocked host's own subdomain is blocked."""
    menu = '<a href="/about">a</a>'
    pages = [(1, "http://bad.net/", menu), (2, "http://new.site/", menu), (3, "http://good.org/fr/", menu),
             (4, "http://shady.site/", '<a href="http://bad.net/x">b</a>'), (5, "http://m.shady.site/", "")]
    schema = "page_id bigint, url string, html string"
    got = {r.page_id: r.verdict for r in url_trust.judge(spark.createDataFrame(pages, schema)).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block"}
    assert url_trust.judge(spark.createDataFrame([], schema)).count() == 0


def test_distrust_goes_against_links(spark):
    links = spark.createDataFrame([("good", "friend", 1), ("shady", "bad", 1)], "source string, target string, weight int")
    seeds = spark.createDataFrame([("good", 1.0, 0.0), ("bad", 0.0, 1.0)], "node string, trust double, distrust double")
    got = {r.node: (r.trust, r.distrust) for r in url_trust.spread(links, seeds).collect()}
    assert got["friend"][0] > 0 == got["friend"][1] and got["shady"][1] > 0 == got["shady"][0]


def test_distrust_has_no_limit_of_distance(spark):
    links = spark.createDataFrame([(f"h{i + 1}", f"h{i}", 1) for i in range(12)], "source string, target string, weight int")
    seeds = spark.createDataFrame([("h0", 0.0, 1.0)], "node string, trust double, distrust double")
    got = {r.node: r.distrust for r in url_trust.spread(links, seeds).collect()}
    assert got == {f"h{i}": pytest.approx(0.15 * 0.85 ** i, rel=0.01) for i in range(13)}


def test_encoding_in_pieces_equals_the_tokenizer(docs):
    path = bpe.default_tokenizer()
    plain = Tokenizer.from_file(path)
    got = bpe.decode(bpe.encode(docs, path, piece_chars=300), path).collect()
    want = sorted((plain.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in rows())
    assert sorted((r.ids, r.text) for r in got) == want


def test_joins_of_cut_text_are_exact():
    path = bpe.default_tokenizer()
    plain, encoding = Tokenizer.from_file(path), bpe.load_encoding(bpe.read_definition(path))
    parts = ["a", "th", " ", "   ", "\n", "'s", "'", "!", "12", "é", "漢", "😀", "<|endoftext|>", "<|endof", "text|>"]
    draw = random.Random(5)
    for _ in range(500):
        text = "".join(draw.choices(parts, [draw.random() ** 5 for _ in parts], k=300))
        size = draw.choice([37, 111, 200])
        pieces = [bpe.encode_text(encoding, text[i:i + size]) for i in range(0, len(text), size)]
        assert bpe.join_tree(encoding, pieces) == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("part,change", [
    ("normalizer", {"type": "Lowercase"}), ("pre_tokenizer", None), ("pre_tokenizer", {"type": "Whitespace"}),
    ("pre_tokenizer", {"type": "ByteLevel", "add_prefix_space": True}), ("model", {"end_of_word_suffix": "</w>"}),
    ("model", {"vocab": {"a": 0, "b": 1, "c": 2, "abc": 3, "ab": 4}}), ("added_tokens", [{"content": "<s>", "id": 5, "lstrip": True}])])
def test_tokenizers_that_encode_in_another_way_are_refused(part, change):
    """A made-up vocabulary of two merges."""
    made = {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False}, "added_tokens": [],
            "model": {"type": "BPE", "vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, "merges": ["a b", ["ab", "c"]]}}
    bpe.check_supported(made)
    with pytest.raises(ValueError):
        bpe.check_supported(made | {part: made[part] | change if part == "model" else change})


def test_line_rules():
    good = prose(4, 60)
    menu = "Home | News | Sport | Contact | Login"
    n, chars, symbols, _, repeated, failed, kept, text = line_rules.judge(f"{menu}\n{good}\nAll rights reserved.")
    assert (failed, kept, text, symbols, repeated) == (False, True, good, 4, 0) and n == 60 + 9 + 3
    assert line_rules.judge("\n".join([menu] * 2 + ["$$ %% && ## ** " * 20]))[6] is False
    # "a b a" occurs twice, and every word is in one of the two.
    assert line_rules.judge("a b a b a")[4] == 5
    assert line_rules.judge("x\nx\n\n\nx")[3] == 2
    assert line_rules.judge(None) == (0, 0, 0, 0, 0, True, False, None)


def test_word_and_line_counts_equal_brute_force():
    draw = random.Random(11)
    tokens = ["a", "B", "#tag", "5%", "été", "x|y", "\u00a0", "<b>", "漢字"]
    for size in [0, 1, 2, 3, 5, 20, 60, 60, 60]:
        text = "".join(draw.choice(tokens) + draw.choice([" ", "\n", "\t", "\n\n", "\r\n"]) for _ in range(size))
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        repeated_lines = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert line_rules.judge(text)[:6] == (
            len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(repeated),
            len(found) < 50 or 100 * len(repeated) > 50 * len(found))


@pytest.mark.parametrize("notice", [
    "Alle Rechte vorbehalten.", "Diese Seite verwendet Cookies.", "Lesen Sie unsere Datenschutzerklärung.",
    "Tous droits réservés.", "Ce site utilise des cookies.", "Lisez notre politique de confidentialité.",
    "Todos los derechos reservados.", "Este sitio utiliza cookies.", "Lea nuestra política de privacidad."])
def test_notices_in_other_languages_are_removed(notice):
    good = prose(4, 60)
    assert line_rules.judge(f"{good}\n{notice}")[-2:] == (True, good)


def test_one_of_each_tells_rows_with_equal_ids_apart(spark):
    texts = [(1, prose(1)), (1, prose(2)), (2, prose(2)), (None, prose(3)), (None, prose(3)), (None, prose(1))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = sorted(simhash.one_of_each(docs, 3, 2).collect(), key=lambda r: r.text)
    assert [tuple(r) for r in got] == sorted([(1, prose(1)), (1, prose(2)), (None, prose(3))], key=lambda r: r[1])


def test_near_duplicates_equal_brute_force(docs):
    got = simhash.near_duplicates(docs, 3, 2).collect()
    group = list(range(len(got)))
    for _ in group:
        for i, j in itertools.combinations(range(len(got)), 2):
            if ((got[i].fp ^ got[j].fp) & (1 << 64) - 1).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    for g in set(group):
        members = [r for r, k in zip(got, group) if k == g]
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {r.component_id for r in members} == {min(ids) if ids else None}


def test_fingerprint_is_the_majority_of_each_bit(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    draw = random.Random(12)
    for size in (0, 1, 2, 3, 4, 9, 10, 40):
        text = "\n".join(draw.choices(["River", "été", "A\u00a0b", "stone", "ÀB"], k=size))
        found = re.sub("[A-Z]", lambda m: m[0].lower(), text).split("\n") if text else []
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text, 3) & (1 << 64) - 1 == want


def test_tree_search_misses_nothing():
    draw = random.Random(2)
    values = {draw.getrandbits(12) for _ in range(400)}
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for q in list(values)[:50]:
        assert sorted(tree.within(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)],
                                   "domain string, lang string, tokens bigint")
    got = {r.lang: r.budget for r in mixing.share_out(leaves, ["domain", "lang"], {}, 400.0, 1).collect()}
    assert got == {"x": 10, "y": pytest.approx(190), "z": pytest.approx(200)}


def test_mixture_keeps_to_its_budget(docs, empty):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    got = mixing.mix(docs.drop("score", "kept"), {"branch": F.col("lang")}, {}, 1.5, 3, 1).collect()
    sizes = [len(re.findall(r"\S+", r[1] or "")) for r in rows()]
    used = sum(r.tokens * r.epochs for r in got)
    assert sum(sizes) < used and abs(used - 1.5 * sum(sizes)) <= max(sizes) / 2 + 1
    assert mixing.mix(empty, {f"{k}_level": v for k, v in levels.items()}, {}, 0.5, 2, 1).count() == 0


def test_a_leaf_gives_the_start_of_its_order(spark):
    """Plain Python goes through each leaf in order and stops next to its budget."""
    sizes = {i: 900 if i < 3 else 10 + i % 7 for i in range(103)}
    docs = spark.createDataFrame([(i, "w " * n, f"s{i % 2}") for i, n in sizes.items()], "doc_id bigint, text string, source string")
    for seed in range(3):
        place = mixing._place(seed, F.lit(1), F.xxhash64("doc_id", "text"))
        order = docs.select("doc_id", "source", place.alias("place")).orderBy("place").collect()
        want, budget = {}, 1.2 * sum(sizes.values()) / 2
        for leaf in ("s0", "s1"):
            members = [r.doc_id for r in order if r.source == leaf]
            totals = [0, *itertools.accumulate(sizes[i] for i in members)]
            left = budget - totals[-1]
            if left < 0:
                continue
            n = min(range(len(totals)), key=lambda k: (abs(totals[k] - left), k))
            want |= {i: 1 + (k < n) for k, i in enumerate(members)}
        got = mixing.mix(docs, {"leaf": F.col("source")}, {}, 1.2, 3, seed).collect()
        if len(want) == len(sizes):
            assert {r.doc_id: r.epochs for r in got} == want


def test_marginal_equals_all_cuts(docs):
    pieces = {p: math.log(w) for p, w in [(b"a", 0.3), (b"b", 0.2), (b"ab", 0.1), (b"ba", 0.05), (b"aba", 0.01)]}

    def cuts(word: bytes) -> float:
        return 1.0 if not word else sum(math.exp(s) * cuts(word[len(p):]) for p, s in pieces.items() if word.startswith(p))

    assert lattice.log_marginal(b"ababab", lattice.prefix_tree(pieces)) == pytest.approx(math.log(cuts(b"ababab")))
    got = lattice.score(docs, F.lit(True), bpe.default_tokenizer()).collect()
    assert len(got) == len(rows()) and all(r.n_known == r.n_tokens and r.score < 0 for r in got)


def test_long_words_take_linear_time():
    """A million bytes without a space are scored like any other word."""
    pieces = {bytes([b]): -5.0 for b in range(256)} | {b"ab": -6.0}
    one = lattice.log_marginal(b"abcd" * 5, lattice.prefix_tree(pieces))
    assert lattice.log_marginal(b"abcd" * 250_000, lattice.prefix_tree(pieces)) == pytest.approx(one * 50_000)


def test_base_score_and_empty_table(spark, empty):
    docs = spark.createDataFrame([(1, "A b a"), (2, "b c"), (3, None), (4, "")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in lattice.score(docs, F.col("doc_id") != 2, bpe.default_tokenizer()).collect()}
    # Training tokens: a a b and three ends; three distinct ones.
    p = lambda c: math.log10((c + 1) / (6 + 1 * (3 + 1)))
    assert {i: r.base_score for i, r in got.items()} == {
        1: pytest.approx(2 * p(2) + p(1) + p(3)), 2: pytest.approx(p(1) + p(0) + p(3)), 3: pytest.approx(p(3)), 4: pytest.approx(p(3))}
    assert [(r.n_tokens, r.n_known, r.train_tokens) for _, r in sorted(got.items())] == [(4, 4, 6), (3, 2, 6), (1, 1, 6), (1, 1, 6)]
    assert lattice.score(empty, F.lit(True), bpe.default_tokenizer()).count() == 0
    assert fingerprints.compare_with_next(empty).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, empty, small_folder):
    for source in (docs, empty):
        now = source
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, small_folder).checkpoint()
            assert now.columns == docs.columns
        last = corpus_pipeline.STAGES[-1][1](spark, now, small_folder)
        assert last.count() == now.count() and (source is empty or now.count() > 0)
