"""Log probabilities of texts under a log-bilinear neural language model.

The two symbols before a token predict its symbol: their vectors, each through a
matrix of its place, are summed and compared with every symbol's vector. The
commonest words are symbols of their own; all others share symbols by their
first and last letters and are told apart by their counts. So the vocabulary is
the whole corpus, while the neural part has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.sampling import labelled_sample, sigmoid
from lakeforge.llm.tables import stored
from lakeforge.llm.words import BETWEEN_SPACES, Words, pieces, words_of

COMMON_WORDS = 510
SHAPES = 512
SYMBOLS = 2 + COMMON_WORDS + SHAPES  # start, end, words, shapes
WIDTH = 24
SAMPLE_DOCUMENTS = 1500
DICTIONARY_WORDS = 1 << 18
END = 0


def _shapes(words: Words) -> np.ndarray:
    """A number from 0 to ``SHAPES`` - 1 from a word's first and last two bytes."""
    if not len(words.starts):
        return np.empty(0, np.int64)
    first, last = words.data[words.starts].astype(np.uint32), words.data[words.ends - 1].astype(np.uint32)
    second = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint32)
    code = np.zeros(len(first), np.uint32)
    for byte in (first, second, last):
        code = code * np.uint32(256) + np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint32)
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(23)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for a, b in pieces(texts):
            words = words_of(texts.slice(a, b - a), BETWEEN_SPACES)
            kinds, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            columns = [np.append(kinds.view(np.int64), END), np.append(_shapes(words)[first], -1), np.append(n, b - a)]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["word", "shape", "n"])


def _sums_by(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the vectors in ``values`` for each of ``n`` row numbers."""
    width = values.shape[1]
    return np.bincount((rows[:, None] * width + np.arange(width)).ravel(), values.ravel(), n * width).reshape(n, width)


def _start(counts: np.ndarray) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Untrained parameters, and the squared gradients seen so far."""
    rng = np.random.default_rng(3)
    share = (counts + 0.5) / (counts + 0.5).sum()
    p = {"r": rng.normal(0, 0.1, (len(counts), WIDTH)), "q": rng.normal(0, 0.1, (len(counts), WIDTH)), "c": np.stack([np.eye(WIDTH), np.eye(WIDTH) / 2]), "b": np.log(share)}
    return p, {k: np.full_like(v, 1e-3) for k, v in p.items()}


def _train(p: dict[str, np.ndarray], seen: dict[str, np.ndarray], before: np.ndarray, target: np.ndarray, counts: np.ndarray, rng: np.random.Generator, batch: int = 2048, noise: int = 128) -> None:
    """One pass of noise-contrastive estimation, which changes ``p`` and ``seen``."""
    n = len(counts)
    share = (counts + 0.5) / (counts + 0.5).sum()
    shift = np.log(noise * share).astype(p["b"].dtype)
    for rows in np.array_split(rng.permutation(len(target)), max(1, len(target) // batch)):
        if not len(rows):
            continue
        near, far, true = before[rows, 0], before[rows, 1], target[rows]
        other = rng.choice(n, noise, p=share)
        made = p["r"][near] @ p["c"][0] + p["r"][far] @ p["c"][1]
        is_true = sigmoid((made * p["q"][true]).sum(1) + p["b"][true] - shift[true]) - 1
        is_noise = sigmoid(made @ p["q"][other].T + p["b"][other] - shift[other])
        back = is_true[:, None] * p["q"][true] + is_noise @ p["q"][other]
        g = {
            "r": _sums_by(near, back @ p["c"][0].T, n) + _sums_by(far, back @ p["c"][1].T, n),
            "q": _sums_by(true, is_true[:, None] * made, n) + _sums_by(other, is_noise.T @ made, n),
            "c": np.stack([p["r"][near].T @ back, p["r"][far].T @ back]),
            "b": np.bincount(true, is_true, n) + np.bincount(other, is_noise.sum(0), n),
        }
        for k in p:
            grad = (g[k] / len(rows)).astype(p[k].dtype)
            seen[k] += grad**2
            p[k] -= 0.1 * grad / np.sqrt(seen[k])


def _vectors(p: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    return p["r"] @ p["c"][0], p["r"] @ p["c"][1], p["q"], p["b"]


def train_nce(before: np.ndarray, target: np.ndarray, counts: np.ndarray, epochs: int = 3) -> tuple[np.ndarray, ...]:
    """Fit the model by noise-contrastive estimation.

    ``before`` has two symbols per row, the nearer one first. Each batch tells
    its true symbols from shared samples of the unigram distribution. Returns
    the symbols' vectors as context at either distance, as target, and biases.
    """
    (p, seen), rng = _start(counts), np.random.default_rng(3)
    for _ in range(epochs):
        _train(p, seen, before, target, counts, rng)
    return _vectors(p)


@dataclass
class Model:
    """Counts of common words and the neural part; everything in it has a fixed greatest size."""

    words: np.ndarray  # sorted hashes of the dictionary
    counts: np.ndarray
    symbol: np.ndarray  # of the dictionary's words; 0 if their shape stands for them
    mass: np.ndarray  # per shape: sum of count + 1 over its words, and 1 for all unknown ones
    vectors: tuple[np.ndarray, ...] | None = None

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all tokens with each text's end, text starts in them, and every word's dictionary place and shape."""
        at = np.minimum(np.searchsorted(self.words, words.hashes.view(np.int64)), len(self.words) - 1)
        place = np.where(self.words[at] == words.hashes.view(np.int64), at, -1)
        shape = _shapes(words)
        symbol = np.where(place >= 0, self.symbol[place], 0)
        symbol = np.where(symbol > 0, symbol, 2 + COMMON_WORDS + shape)
        out = np.ones(len(symbol) + len(words.counts), np.int64)
        out[np.arange(len(symbol)) + words.owner] = symbol
        return out, words.bounds[:-1] + np.arange(len(words.counts)), place, shape

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each symbol after each one at either distance, and log normalisers for all pairs of contexts.

        The exponent of a sum is a product, so one matrix product sums over all
        symbols for every pair at once.
        """
        near, far, target, bias = self.vectors
        a, b = near @ target.T + bias, far @ target.T
        high_a, high_b = a.max(1, keepdims=True), b.max(1, keepdims=True)
        total = np.log(np.exp(a - high_a) @ np.exp(b - high_b).T) + high_a + high_b.T
        return a, b, total


def contexts(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The two symbols before every token; 0 before a text's start."""
    out = np.zeros((len(symbols), 2), np.int64)
    out[1:, 0], out[2:, 1] = symbols[:-1], symbols[:-2]
    out[starts] = 0
    out[np.minimum(starts + 1, len(symbols) - 1), 1] = 0
    return out


def _symbol_lists(model: Model):
    def convert(texts: pa.Array) -> pa.Array:
        out = []
        for a, b in pieces(texts):
            symbols, starts, _, _ = model.tokens(words_of(texts.slice(a, b - a), BETWEEN_SPACES))
            out += np.split(symbols.astype(np.int16), starts[1:])
        return pa.array(out, pa.list_(pa.int16()))

    return convert


def _trainer(model: Model, p: dict[str, np.ndarray], seen: dict[str, np.ndarray], counts: np.ndarray):
    """Train on all texts of a partition, from common parameters on; gives its tokens and its parameters."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares = ({k: v.astype(np.float32) for k, v in x.items()} for x in (p, seen))
        rng, n = np.random.default_rng(5), 0
        for batch in batches:
            texts = batch.column("text")
            for a, b in pieces(texts):
                symbols, starts, _, _ = model.tokens(words_of(texts.slice(a, b - a), BETWEEN_SPACES))
                _train(own, squares, contexts(symbols, starts), symbols, counts, rng)
                n += len(symbols)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), *(pa.array([v.tobytes()]) for v in own.values())], ["n", *own])

    return train


def _sums(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum of a value per word over each text."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[words.bounds])


def _scorer(model: Model):
    def score(texts: pa.Array) -> pa.Array:
        near, far, total = model.tables()
        columns: list[list] = [[], [], [], [], []]
        for a, b in pieces(texts):
            words = words_of(texts.slice(a, b - a), BETWEEN_SPACES)
            symbols, starts, place, shape = model.tokens(words)
            before = contexts(symbols, starts)
            neural = near[before[:, 0], symbols] + far[before[:, 1], symbols] - total[before[:, 0], before[:, 1]]
            neural = np.add.reduceat(neural, starts) / np.log(10)
            log_count = np.where(place >= 0, log_counts[place], 0.0)
            alone = (place >= 0) & (model.symbol[place] > 0)
            within = _sums(words, np.where(alone, 0.0, log_count - np.log10(model.mass[shape])))
            rare = np.flatnonzero(place < 0)
            cut = np.searchsorted(rare, words.bounds[1:-1])
            columns[0].append(words.counts + 1)
            columns[1].append(_sums(words, place >= 0).round().astype(np.int64))
            columns[2].append(_sums(words, log_count))
            columns[3].append(neural + within)
            columns[4] += np.split(words.hashes[rare].view(np.int64), cut)
        arrays = [pa.array(np.concatenate(c)) for c in columns[:4]]
        return pa.StructArray.from_arrays([*arrays, pa.array(columns[4], pa.list_(pa.int64()))], ["n_tokens", "found", "log_counts", "score", "rare"])

    log_counts = np.log10(model.counts + 1.0)
    return score


def log_probabilities(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``text`` of ``docs`` with a model learned from ``training`` (both with ``doc_id`` and ``text``).

    Tokens are words between spaces, with A-Z in lower case, and one end per
    text; null texts are empty. Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one unigram counts) and
    ``score`` (under the neural model). Both give all unseen words together the
    place of one word. All training texts are counted, and the neural part learns
    from all of them; about ``SAMPLE_DOCUMENTS`` give it a common start.

    Counts of the ``DICTIONARY_WORDS`` commonest words go to all tasks. The
    counts of other words meet the texts in a join.
    """
    counts = training.select("text").mapInArrow(_count, "word long, shape long, n long").groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    train_tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).toArrow()
    word, shape, n = (common.column(k).to_numpy() for k in ("word", "shape", "n"))
    symbol = np.zeros(len(word), np.int64)
    symbol[:COMMON_WORDS] = 2 + np.arange(min(len(word), COMMON_WORDS))
    mass = np.ones(SHAPES)
    for r in counts.where("shape >= 0").groupBy("shape").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[r.shape] += r.mass
    np.subtract.at(mass, shape[:COMMON_WORDS], n[:COMMON_WORDS] + 1)
    order = np.argsort(word)
    model = Model(*(x[order] if len(x) else np.zeros(1, np.int64) for x in (word, n, symbol)), mass)

    lists = labelled_sample(training, training.withColumn("any", F.lit(1)), "any", SAMPLE_DOCUMENTS)
    rows = [np.array(r[0], np.int64) for r in lists.select(F.arrow_udf(_symbol_lists(model), "array<smallint>")("text")).collect()]
    target = np.concatenate(rows) if rows else np.empty(0, np.int64)
    starts = np.cumsum([0, *map(len, rows)])[:-1]
    before = contexts(target, starts) if len(target) else np.empty((0, 2), np.int64)
    frequency = np.bincount(target, minlength=SYMBOLS)
    (p, seen), rng = _start(frequency), np.random.default_rng(3)
    for _ in range(3):
        _train(p, seen, before, target, frequency, rng)
    # From there, every partition trains on all its texts, and the results are averaged by their tokens.
    trained = stored(training.select("text").mapInArrow(_trainer(model, p, seen, frequency), "n long, r binary, q binary, c binary, b binary"), "trained")
    tokens, sums = 0, {k: np.zeros_like(v) for k, v in p.items()}
    for row in trained.toLocalIterator():
        tokens += row.n
        for k in p:
            sums[k] += row.n * np.frombuffer(row[k], np.float32).reshape(p[k].shape)
    model.vectors = _vectors({k: v / tokens for k, v in sums.items()} if tokens else p)

    result = "struct<n_tokens:long,found:long,log_counts:double,score:double,rare:array<long>>"
    scored = docs.select("doc_id", F.arrow_udf(_scorer(model), result).asNondeterministic()("text").alias("s"))
    scored = stored(scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*"), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    end = counts.where(F.col("word") == END).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    rest = F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0)) + int(end > 0)).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rest + float(np.log10(end + 1)) - F.col("n_tokens") * float(np.log10(train_tokens + kinds + 1))).alias("base_score"),
        (F.col("score") + rest).alias("score"),
    )
