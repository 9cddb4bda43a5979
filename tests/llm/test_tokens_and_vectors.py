"""Tokenizer alignment, packing and whitening against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeforge.llm import alignment, packing, whitening

DOCS = "doc_id long, text string, source string, row long, a string"


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [
        None, "", " ", "  ", "a", "a ", " a", "a  b\n\n c\t d ", "a<|endoftext|> b", "<s>x</s> <0x41>", "ein ▁ Strich", "naïve çedilla ß", "日本語 のテキスト です",
        "🙂🙂 ok  x", "don't we'll I'M", "a" * 700, " " * 12_000 + "x", "\r\n\r\n", "\x00 null", "x" + " " * 40, "the the the the", "the the the the",
    ]
    alphabet = "abcdeé  \n.1"
    odd += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(200))) for _ in range(40)]
    return [*enumerate(odd), (0, "again the same id"), (None, "no id")]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, [None, "s1", "s2"][k % 3], 7, "x") for k, (i, t) in enumerate(texts)], DOCS)


def _groups(text, one, other):
    """Groups of ids that end at the same byte, by walking along both token lists."""
    if not text:
        return []
    b = other.encode(text)
    pieces = [other.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    whole = (" " + text).encode()
    if b"".join(b_bytes) != whole:
        return []
    to_byte = packing.byte_bpe(_file("byte_bpe_50k.json"), True).token_bytes
    a = one.encode(" " + text, add_special_tokens=False).ids
    a_ends, b_ends = np.cumsum([len(to_byte[i]) for i in a]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
    assert a_ends[-1] == len(whole)
    out, low = [], 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        out.append(([i for i, e in zip(a, a_ends) if low < e <= cut], [i for i, e in zip(b, b_ends) if low < e <= cut]))
        low = cut
    return out


@pytest.mark.parametrize("most_broadcast", [1 << 19, 3])
def test_alignment_matches_plain_version(spark, texts, most_broadcast):
    one, other = Tokenizer.from_buffer(_file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_proto=_file("piece_bpe_32k.model"))
    one.encode_special_tokens = True
    groups = [_groups(t, one, other) for _, t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    docs = Counter(pair for counted in links for pair in counted)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    expected = []
    for (i, _), g, counted in zip(texts, groups, links):
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        expected.append((
            i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(counted.values()),
            sum(n for p, n in counted.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in counted.items()),
            hashlib.sha256(listed.encode()).hexdigest() if listed else "",
        ))
    found = alignment.aligned_tokens(_documents(spark, texts), _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"), most_broadcast)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_packing_keeps_every_id_once(spark, texts):
    one = Tokenizer.from_buffer(_file("byte_bpe_50k.json"))
    ids = Counter()
    for i, t in texts:
        ids[i, np.array([*one.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()] += 1
    rows = packing.packed(_documents(spark, texts), _file("byte_bpe_50k.json"), end=1, window=64).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    sizes = defaultdict(int)
    for sequence, offset, length in places:
        assert offset == sizes[sequence] and length > 0
        sizes[sequence] += length
    assert sorted(sizes) == list(range(len(sizes))) and all(sizes[s] == 64 for s in range(len(sizes) - 1))
    pieces = Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows)
    starts = {r.doc_id: set() for r in rows}
    for r in rows:
        starts[r.doc_id].add((r.start, r.length))
    cut = Counter()
    for (i, raw), n in ids.items():
        for start, length in starts[i]:
            piece = raw[4 * start : 4 * (start + length)]
            if len(piece) == 4 * length:
                cut[i, start, length, zlib.crc32(piece), len(raw) // 4] += n
    assert not pieces - cut
    assert sum(r.length for r in rows) == sum(len(raw) // 4 * n for (_, raw), n in ids.items())


@pytest.mark.parametrize("weights", [None, {"big": 0.5, "small": 0.5}])
def test_every_window_has_the_target_mixture(spark, weights):
    """While all queues last, their parts of the first windows are off by one document of each."""
    rows = [(i, "big" if i % 4 else "small", 1 + i % 7, i) for i in range(4000)]
    served = packing.served_rounds(spark.createDataFrame(rows, "key long, queue string, n_tokens long, row long"), 40, weights)
    order = sorted(served.collect(), key=lambda r: (r["round"], r.queue, r.key))
    total = {q: sum(r.n_tokens for r in order if r.queue == q) for q in ("big", "small")}
    target = (weights or {q: n / sum(total.values()) for q, n in total.items()})["small"]
    for windows in (1, 10, 50):
        some = [r for r in order if r["round"] <= windows]
        small = sum(r.n_tokens for r in some if r.queue == "small")
        assert abs(small - target * 40 * windows) <= 7
    places = {r.key: r.position for r in packing.line_up(served).collect()}
    at = 0
    for r in order:
        assert places[r.key] == at
        at += r.n_tokens


def test_weights_must_be_positive(spark):
    with pytest.raises(ValueError):
        packing.served_rounds(spark.createDataFrame([(1, "a", 1)], "key long, queue string, n_tokens long"), 10, {"a": 0.0})


def test_whitening_matches_eigenvectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.6, 0.4]) + 100
    base[:, 5] = base[:, 4]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), 7, 0.5) for i, v in enumerate(base)] + [(1000 + i, v, 7, 0.5) for i, v in enumerate(odd)] + [(5, base[5].tolist(), 7, 0.5)]
    found = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long, whitened double"), "vec_id", "embedding", 4).toPandas()
    x = np.floor(64 * np.vstack([base, base[5]])).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(0)) @ axes[:, :4] / np.sqrt(values[:4])
    assert len(found) == 301 * 4 and set(found.n) == {301}
    for k in range(4):
        part = found[found.component == k + 1].sort_values(["vec_id"])
        order = np.argsort([*range(300), 5], kind="stable")
        got, want = part.whitened.to_numpy(), expected[order, k]
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert np.allclose(part.explained, values[k] / values.sum(), rtol=1e-12)
    assert found.identity_error.max() < 1e-9
    first = x.astype(object)
    exact = sorted(int(((301 * v - first.sum(0)) ** 2).sum()) for v in first)
    assert sorted(int(d) for d in found[found.component == 1].deviation) == exact


def test_whitening_of_huge_entries_stays_exact(spark):
    rows = [(i, [float(v), 1.0 * i]) for i, v in enumerate([2**39, -(2**39), 3, 5])]
    found = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding").where("component = 1").collect()
    x = np.array([[64 * int(v) + 10**6 for v in r[1]] for r in rows], dtype=object)
    assert {r.vec_id: int(r.deviation) for r in found} == {i: int(((4 * v - x.sum(0)) ** 2).sum()) for i, v in enumerate(x)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert alignment.aligned_tokens(docs, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")).count() == 0
    assert packing.packed(docs, _file("byte_bpe_50k.json"), end=1).count() == 0
    vectors = spark.createDataFrame([(1, None), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened(vectors.limit(0), "vec_id", "embedding").count() == 0
    assert whitening.whitened(vectors, "vec_id", "embedding").count() == 0
