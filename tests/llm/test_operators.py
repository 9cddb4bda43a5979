"""Operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeforge.llm import chat, components, decontaminate, fm_index, language, levenshtein, lines, log_bilinear, minhash, mixing, sharding, teams, toxicity, vectors

DOCS = "doc_id long, text string, team string, node long"


def _documents(spark, rows):
    """Documents with two extra columns named like columns of the operators."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "x" * 50_000)]
    for i in range(10, 40):
        words = list(base) if i < 30 else [f"v{rng.randrange(900)}" for _ in range(60)]
        words[rng.randrange(60)] = f"n{i}"
        rows.append((i, " ".join(words)))
    return [*rows, rows[6], (50, rows[6][1])]


@pytest.mark.parametrize("block_rows", [4096, 6])
def test_near_duplicates_match_all_pairs(spark, near_copies, block_rows):
    sets = {}
    for i, text in near_copies:
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    found = minhash.near_duplicates(_documents(spark, near_copies), 2, 80, block_rows).collect()
    assert len(found) == len(near_copies)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_fm_index_finds_and_locates_all():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 500), 0)
    index = fm_index.FMIndex(text)
    patterns = np.array([p for p in itertools.product(range(1, 4), repeat=3)] + [[0, 2, 1], [0, 0, 3]])
    which, low, high = index.search(patterns)
    found = {(int(w), int(x)) for w, a, b in zip(which, low, high) for x in index.locate(np.arange(a, b))}
    plain = [p[p > 0] for p in patterns]
    assert found == {(k, i) for k, p in enumerate(plain) for i in range(len(text) - len(p) + 1) if (text[i : i + len(p)] == p).all()}


def test_leaks_give_spans_to_remove(spark):
    docs = _documents(spark, [(1, "Été! a b c d, e f"), (2, None), (3, "b c"), (4, "short")])
    items = spark.createDataFrame([(9, "B C  D"), (8, "Short"), (7, None), (6, "!")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, items, window=3).collect()}
    span = found[1].leaks.spans[0]
    assert found[1].text[span.start_char : span.end_char] == "b c d" and (span.first, span.end) == (2, 5)
    assert found[1].leaks["items"] == ["9"] and found[4].leaks["items"] == ["8"]
    assert found[2].leaks.n_words == 0 and not found[3].leaks.spans and found[1].team == "x"


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(4, 16))
    x = [base[k % 4] + rng.normal(size=16) * rng.choice([0.01, 0.06, 1]) for k in range(120)]
    rows = [(k, v.tolist(), k % 8 // 4, "x") for k, v in enumerate(x)]
    rows += [(200, rows[0][1], 0, "x"), (201, None, 0, "x"), (202, [0.0] * 16, 0, "x"), (203, [float("nan")] * 16, 0, "x"), (204, rows[0][1], None, "x"), (205, [1.0], 0, "x"), (206, [], 0, "x")]
    unit = np.array([r[1] for r in rows[:121]]) / np.linalg.norm([r[1] for r in rows[:121]], axis=1)[:, None]
    label = np.array([r[2] for r in rows[:121]])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(121, dtype=bool)
    found = {r.id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "id long, v array<double>, g int, node string"), "id", "v", "g").collect()}
    assert len(found) == len(rows) and [found[r[0]].n_links for r in rows[:121]] == links.sum(1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(201, 207))
    assert all(found[rows[a][0]].component_id == found[rows[b][0]].component_id for a, b in np.argwhere(links))


def test_edit_distance_and_lexicon():
    rng = random.Random(2)
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 8))) for _ in range(60)]

    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    assert all(lines.edit_distance(a, b) == plain(a, b) for a in words for b in words)
    terms = [w for w in words[:12] if len(w) >= 4]
    lexicon = levenshtein.FuzzyLexicon(terms, least_fuzzy=4)
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    got = lexicon.match(data, ends - [len(w) for w in words], ends)
    assert got.tolist() == [2 if w in terms else int(min(plain(w, t) for t in terms) <= 1) for w in words]


def test_near_copies_are_compared_only_where_they_differ(monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(90)]
    changed = [w if k % 20 != 9 else "xyz" for k, w in enumerate(words)]
    compared, distance = [], lines.edit_distance
    monkeypatch.setattr(lines, "edit_distance", lambda a, b, most=None: compared.append(len(b)) or distance(a, b, most))
    assert lines.similar(" ".join(words), " ".join(changed), 80)
    assert sum(compared) < 100


def test_edit_distance_stops_only_above_the_limit():
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab ") for _ in range(rng.randrange(90))) for _ in range(40)]
    for a, b in itertools.product(texts, texts):
        exact, found = lines.edit_distance(a, b), lines.edit_distance(a, b, 20)
        assert found == exact if exact <= 20 else found > 20
        assert lines.similar(a, b, 80) == (exact <= 20 * max(len(a), len(b)) // 100)


def test_blocks_of_lines_with_many_words():
    rng = np.random.default_rng(7)
    sizes = np.array([3, 9000, 1, 1400])
    hashes = rng.integers(0, 1 << 63, sizes.sum(), dtype=np.uint64)
    blocks, counts = lines._blocks(hashes, sizes)
    for row, part in enumerate(np.split(hashes, np.cumsum(sizes)[:-1])):
        for k in range(lines.BLOCKS):
            held = np.unique(part[part % np.uint64(lines.BLOCKS) == k] >> np.uint64(28))
            bits = np.unpackbits(lines.mix(held).astype(np.uint32).view(np.uint8).reshape(-1, 4), axis=1)
            wanted = np.packbits(2 * bits.sum(0, dtype=int) > len(held)).view(np.int32)[0] if len(held) else 0
            assert (blocks[row, k], counts[row, k]) == (wanted, len(held))


def test_few_lines_of_a_large_team_are_compared_in_full(monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["tion", "ing", "er", "the", "of", "an"]) + rng.choice("abcdefgh") * rng.randrange(3) for _ in range(12)) for _ in range(150)]
    texts += [t[:9] + "éx" + t[12:] for t in texts[:20]] + ["", "a" * 700, "a" * 600]
    wanted = [[k for k, t in enumerate(texts) if lines.similar(one, t, 80)] for one in texts]
    compared, similar = [], lines.similar
    monkeypatch.setattr(lines, "similar", lambda *a: compared.append(a) or similar(*a))
    linked = lines.edit_matcher(80)([t.encode() for t in texts])
    assert [linked(i).tolist() for i in range(len(texts))] == wanted
    assert len(compared) < 0.3 * len(texts) ** 2


def test_links_across_blocks_of_a_large_team(spark):
    words = [f"{k:04}" * 5 for k in range(60)]
    rows = [(n, 0, 3, (words[n % 60] + "x" * (n // 60)).encode()) for n in range(180)]
    items = spark.createDataFrame(rows, "node long, team long, blocks long, payload binary")
    links = teams.links_within(items, items.select("node", "team", "blocks"), lines.edit_matcher(80)).collect()
    sets = components.UnionFind()
    for a, b in links:
        sets.union(a, b)
    plain = components.UnionFind()
    for a, _, _, x in rows:
        for b, _, _, y in rows[:a]:
            if lines.similar(x.decode(), y.decode(), 80):
                plain.union(a, b)
    assert [sets.find(n) for n in range(180)] == [plain.find(n) for n in range(180)]


def test_fuzzy_lines_keep_the_first(spark):
    long = " ".join(f"word{k}" for k in range(80))
    docs = _documents(spark, [(1, f"{long}\nother line here"), (2, f"new\n{long.upper()}!\n\n"), (3, None), (4, "")])
    found = lines.fuzzy_lines(docs)
    assert {(r.doc_id, r.n_lines, tuple(r.repeats)) for r in found.collect()} == {(1, 2, ()), (2, 2, (1,)), (3, 0, ()), (4, 0, ())}
    assert {r.doc_id: r.text for r in lines.without_repeats(docs, found).collect()}[2] == "new\n\n"


def test_rebalancing_moves_few_slots(spark):
    loads = spark.range(400).select(F.col("id").cast("int").alias("slot_id"), (F.col("id") % 17 + 20).alias("bytes"), F.lit(1).cast("long").alias("n_rows"))
    first = sharding.first_map(loads, 8).cache()
    grown = sharding.rebalanced_map(first, loads, 9)
    sums = [r[0] for r in grown.join(loads, "slot_id").groupBy("shard").agg(F.sum("bytes")).select("sum(bytes)").collect()]
    moved = grown.join(first.withColumnRenamed("shard", "old"), "slot_id").where("shard <> old").count()
    assert len(sums) == 9 and max(sums) - min(sums) <= 40 and moved <= 80


def test_mix_gives_shortage_to_siblings_first(spark):
    sizes = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = {r.leaf: r.budget for r in mixing.leaf_budgets(sizes, ["top", "leaf"], {}, 0.4, 1).collect()}
    assert got == pytest.approx({"x": 10, "y": 392, "z": 402})
    docs = spark.createDataFrame([(k, "t " * 9 + "t", "ab"[k % 2], k) for k in range(400)], "doc_id long, text string, s string, epoch int")
    drawn = mixing.mixed(docs, ["s"], {"s": {"a": 3.0}}, share=0.9, epochs=2).groupBy("s").count().collect()
    assert {r.s: r["count"] for r in drawn} == {"a": 270, "b": 90}


def test_chat_masks_cover_own_words(spark):
    turns = spark.createDataFrame([(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "?"), (None, 0, "ann", "lost")], "conv_id long, turn long, role string, text string")
    views = {r.speaker: r for r in chat.perspectives(turns).collect()}
    assert set(views) == {"ann", "bob"}
    assert [views["ann"].text[s.start : s.end] for s in views["ann"].learn] == ["hi<|end|>"]
    assert "<|user name=ann|>\nhi" in views["bob"].text and "name=unknown" in views["bob"].text


def test_chat_parts_join_to_the_whole_dialogue(spark):
    # Made-up turns: bob is silent in the first parts, the system turn stands in the first only.
    said = [("system", "be kind"), ("ann", "one"), ("cat", "two"), ("ann", "three"), ("bob", "four")]
    turns = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(said)], "conv_id long, turn long, role string, text string")
    whole = {r.speaker: r.text for r in chat.perspectives(turns).collect()}
    parts = sorted(chat.perspectives(turns, 2).collect(), key=lambda r: r.part)
    assert len(parts) == 9 and all(r.text.startswith("<|system|>\nbe kind") for r in parts)
    assert {s: "".join(r.text[r.repeated :] for r in parts if r.speaker == s) for s in whole} == whole
    assert [r.text[s.start : s.end] for r in parts if r.speaker == "bob" for s in r.learn] == ["four<|end|>"]


def test_neural_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    target = rng.integers(1, 30, 4000)
    model = log_bilinear.Model(np.zeros(1), np.zeros(1), np.zeros(1), np.ones(1))
    model.vectors = log_bilinear.train_nce(log_bilinear.contexts(target, np.array([0])), target, np.bincount(target, minlength=30))
    near, far, total = model.tables()
    assert np.exp(near[3] + far[7] - total[3, 7]).sum() == pytest.approx(1)


def test_neural_part_learns_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "SAMPLE_DOCUMENTS", 1)
    order = [f"{a}{b}" for a in "bcdfg" for b in "klmn"]
    docs = _documents(spark, [(k, " ".join(order[(k + i) % 20] for i in range(400))) for k in range(400)]).coalesce(2)
    learned = log_bilinear.log_probabilities(docs.where("doc_id < 5"), docs).collect()
    assert all(r.score / r.n_tokens > -0.6 for r in learned)  # each word follows from the one before


def test_models_learn_from_held_out_truth(spark):
    rng = random.Random(1)
    make = {"aa": "the and with from", "bb": "der und mit von", "cc": "les avec pour dans"}
    docs = [(k, " ".join(rng.choice(make[lang].split()) for _ in range(20)), lang) for k, lang in enumerate(list(make) * 20)]
    table = spark.createDataFrame([*docs, (900, None, "aa"), (901, "12 !", "bb"), (902, "the and", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.p for r in table.select("doc_id", language.language_predictor(table.where("doc_id % 2 = 0")).alias("p")).collect()}
    assert all(found[i].lang == lang for i, _, lang in docs) and found[900].lang == found[901].lang == "und" and found[902].lang == "aa"


def test_toxicity_learns_terms_and_misspellings(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join([*rng.sample(words, 12), *(["nastyword"] if k % 4 == 0 else [])] + rng.sample(words, 5))) for k in range(400)]
    docs = _documents(spark, [*rows, (900, None), (901, "you nastywrd w1 w2"), (902, "w1 w2 w3")])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_scorer(docs, labels).alias("s")).collect()}
    assert min(score[k] for k in range(0, 400, 4)) > 0.5 > 0.3 > max(score[k] for k in range(1, 400, 4))
    assert score[900] < 0.3 and score[902] < 0.3 and score[901] > score[902]


def test_misspelled_inflections_are_toxic(spark):
    rng = random.Random(3)
    words, forms = [f"w{k}" for k in range(400)], ["nastily", "nastiest", "nastiness", "nastier"]
    rows = [(k, " ".join([*rng.sample(words, 12), *([forms[k // 4 % 4]] if k % 4 == 0 else [])] + rng.sample(words, 5))) for k in range(400)]
    docs = _documents(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    terms = toxicity.learn_terms(docs.join(labels, "doc_id"))
    assert any(t.endswith("*") for t in terms)
    lexicon = levenshtein.FuzzyLexicon(terms)
    # The misspelling is made up for the test.
    found = toxicity.hit_features(pa.array(["w1 nxstiness w2", "w1 nastiness", "w1 w2 w3"]), lexicon)
    assert found[0, 1] > 0 and found[1, 0] > 0 and not found[2].any()


def test_empty_tables(spark):
    docs = _documents(spark, [])
    assert minhash.near_duplicates(docs).count() == 0
    assert lines.fuzzy_lines(docs).count() == 0
    assert log_bilinear.log_probabilities(docs, docs).count() == 0
    assert mixing.mixed(docs, ["team"], {}).count() == 0


def test_language_profiles_do_not_depend_on_neighbours():
    texts = ["und", "", "der", None, "a", "the cat", "ü", "und"]
    one_by_one = np.vstack([language.profiles(pa.array([t], pa.string())) for t in texts])
    assert (language.profiles(pa.array(texts)) == one_by_one).all()
    assert (language.profiles(pa.array(texts[::-1])) == one_by_one[::-1]).all()


def test_pipeline_keeps_columns_of_any_name(spark, tiny_dir):
    """Columns named like those that the operators use themselves come through unchanged."""
    names = "score _score text_hash leaks epoch kept_epoch slot slot_id shard_ dealt whole rest stop times _times _level_0 __level_0 place range tokens budget node component a b kept row".split()
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names}).withColumn("n.x", F.lit(1))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tiny_dir)
        assert out.columns == docs.columns + (["shard"] if name == "sharding" else []), name
        docs = out
    rows = docs.collect()
    assert 0.5 * before < len(rows) <= before
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_other_values_have_a_weight_of_their_own(spark):
    sizes = spark.createDataFrame([(s, 1000) for s in ("a", "b", "c")], "s string, tokens long")
    found = {r.s: round(r.budget) for r in mixing.leaf_budgets(sizes, ["s"], {"s": {"a": 3.0, None: 1.0}}, 0.3, 1).collect()}
    assert found == {"a": 540, "b": 180, "c": 180}


def test_equal_siblings_share_equally(spark):
    sizes = spark.createDataFrame([(s, 2000) for s in "abc"], "s string, tokens long")
    assert {r.s: round(r.budget) for r in mixing.leaf_budgets(sizes, ["s"], {}, 0.5, 1).collect()} == {"a": 1000, "b": 1000, "c": 1000}


def test_fuzzy_lines_with_a_changed_word(spark):
    rng = random.Random(8)
    base = [[f"{rng.choice(['the', 'of', 'and'])}" if k % 3 == 0 else f"w{rng.randrange(5000)}" for k in range(n)] for n in [10] * 150 + [40] * 50]
    edited = [list(words) for words in base]
    for words in edited:
        words[1] = words[1][:-1] + "x"
    docs = _documents(spark, [(1, "\n".join(map(" ".join, base))), (2, "\n".join(map(" ".join, edited)))])
    found = {r.doc_id: r.repeats for r in lines.fuzzy_lines(docs).collect()}
    assert found[1] == [] and len(found[2]) >= 0.9 * len(base)


@pytest.mark.parametrize("texts", [[], [None, "", "\n\n", "!"]])
def test_fuzzy_lines_without_words(spark, texts):
    found = lines.fuzzy_lines(_documents(spark, list(enumerate(texts)))).collect()
    assert [(r.n_lines, r.repeats) for r in found] == [(0, [])] * len(texts)
