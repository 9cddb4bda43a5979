"""Toxicity of documents from a learned lexicon, matched with misspellings and read in context."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.levenshtein import EXACT, FUZZY, FuzzyLexicon
from lakeforge.llm.sampling import labelled_sample, sigmoid
from lakeforge.llm.tables import stored
from lakeforge.llm.words import ALPHANUMERIC, pieces, words_of

SAMPLE_PER_LABEL = 5000
MOST_TERMS = 400
QUOTE_WORDS = 30
CONTEXT_WORDS = 25
_QUOTES = ('"', "«", "»", "“", "”", "„")


def _quoted(data: np.ndarray, starts: np.ndarray, offsets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words stand between two quotation marks at most ``QUOTE_WORDS`` words away on both sides.

    Marks pair up in the order of each text, so a text between two quotations is not quoted.
    """
    mark = data == ord('"')
    for sign in _QUOTES[1:]:
        raw = sign.encode()
        if len(data) >= len(raw):
            same = np.ones(len(data) - len(raw) + 1, bool)
            for k, byte in enumerate(raw):
                same &= data[k : len(data) - len(raw) + 1 + k] == byte
            mark[: len(same)] |= same
    places = np.flatnonzero(mark)
    if not len(places) or not len(starts):
        return np.zeros(len(starts), bool)
    before = np.searchsorted(places, starts)
    earlier = before - np.repeat(np.searchsorted(places, offsets[:-1]), np.diff(bounds))
    later = np.repeat(np.searchsorted(places, offsets[1:]), np.diff(bounds)) - before
    at = np.searchsorted(starts, places)  # the first word after each mark
    word = np.arange(len(starts))
    near = (word - at[np.maximum(before - 1, 0)] < QUOTE_WORDS) & (at[np.minimum(before, len(at) - 1)] - word <= QUOTE_WORDS)
    return (earlier % 2 == 1) & (later > 0) & near


def hit_features(texts: pa.Array, lexicon: FuzzyLexicon) -> np.ndarray:
    """Per text: exact, misspelled and quoted hits (log scale), the densest context window, and hits per 100 words."""
    out = []
    for a, b in pieces(texts):
        words = words_of(texts.slice(a, b - a), ALPHANUMERIC)
        lower = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint8)
        kind = lexicon.match(lower, words.starts, words.ends)
        hits = np.flatnonzero(kind)
        quoted = _quoted(words.data, words.starts, words.offsets, words.bounds)[hits]
        owner = np.searchsorted(words.bounds, hits, "right") - 1
        plain = hits[~quoted]
        own = owner[~quoted]
        # Hits in the window that starts at each unquoted hit.
        last = np.minimum(np.searchsorted(plain, plain + CONTEXT_WORDS), np.searchsorted(own, own, "right"))
        densest = np.zeros(b - a)
        np.maximum.at(densest, own, last - np.arange(len(plain)))
        counts = [np.bincount(owner[rows], minlength=b - a) for rows in ((kind[hits] == EXACT) & ~quoted, (kind[hits] == FUZZY) & ~quoted, quoted)]
        share = 100 * counts[0] / np.maximum(words.counts, 1)
        out.append(np.column_stack([*np.log1p(counts), np.log1p(densest), np.log1p(share)]))
    return np.concatenate(out) if out else np.empty((0, 5))


def _evidence(toxic: Column, every: Column, rate: float) -> Column:
    """Log-likelihood ratio of a toxic share against the sample's; 0 unless it is clearly higher."""
    share = toxic / every
    rest = F.when(share < 1, (every - toxic) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    return F.when(share > max(0.8, (1 + rate) / 2), 2 * (toxic * F.log(share / rate) + rest)).otherwise(0.0)


def learn_terms(sample: DataFrame) -> list[str]:
    """Words and word beginnings (with ``*``) that mark toxic texts beyond chance.

    A term must stand in several toxic documents, and its evidence comes from
    the different words before it: copies of one text repeat these and add none.
    A beginning counts only where it stands for several words. The words that it
    covers come after all terms: the beginning finds them as they are, they find
    their misspellings.
    """
    # Like the matching: A-Z in lower case, everything but digits, letters and non-ASCII characters separates.
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = sample.select("doc_id", "toxic", F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+").alias("words"))
    total = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not total[0] or not total[1] or total[0] == total[1]:
        return []
    rate = float(total[1] / total[0])
    starts = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in (4, 5, 6, 7)]
    terms = texts.select("doc_id", "toxic", F.explode(F.array_distinct("words")).alias("word")).where(F.length("word") >= 4)
    terms = terms.select("doc_id", "toxic", F.explode(F.array(F.col("word"), *starts)).alias("term")).where("term IS NOT NULL").distinct()
    counts = stored(terms.groupBy("term").agg(F.sum("toxic").alias("k"), F.count("*").alias("n")), "terms")
    evidence = _evidence(F.col("k"), F.col("n"), rate)
    likely = counts.where("k >= 4").withColumn("evidence", evidence).where("evidence > 0").orderBy(F.desc("evidence"), "term").limit(20 * MOST_TERMS).select("term")

    context = F.expr("inline(transform(words, (w, i) -> struct(w AS word, get(words, i - 1) AS before)))")
    same = F.expr("substring(word, 1, 4) = substring(term, 1, 4) AND (word = term OR startswith(concat(word, '*'), rtrim('*', term)) AND endswith(term, '*') AND concat(word, '*') <> term)")
    seen = texts.select("toxic", context).join(F.broadcast(likely), same).select("term", "toxic", "before").distinct()
    seen = seen.groupBy("term").agg(F.sum("toxic").alias("k"), F.count("*").alias("n")).withColumn("evidence", evidence)
    least = 2 * math.log(max(counts.count(), 2))  # so that about one term passes by chance
    found = {r.term: r.evidence for r in seen.where(F.col("evidence") >= least).orderBy(F.desc("evidence"), "term").collect()}
    terms: list[str] = []
    for term, weight in found.items():
        covered = any(term.startswith(t[:-1]) for t in terms if t.endswith("*"))
        one_word = term.endswith("*") and any(w.startswith(term[:-1]) and x >= 0.8 * weight for w, x in found.items() if not w.endswith("*"))
        if not covered and not one_word:
            terms.append(term)
    heads = [t[:-1] for t in terms if t.endswith("*")]
    terms = [t for t in terms if not any(t.startswith(h) and t != h + "*" for h in heads)][:MOST_TERMS]
    covered = F.lit(False)
    for n in (4, 5, 6, 7):
        covered |= F.substring("term", 1, n).isin([t[:-1] for t in terms if t.endswith("*") and len(t) == n + 1])
    words = counts.where(covered & ~F.col("term").endswith("*") & (evidence > 0)).orderBy("term").select("term")
    return terms + [r.term for r in words.collect()]


def _fit_logistic(x: np.ndarray, y: np.ndarray, prior: float) -> np.ndarray:
    """Logistic regression by Newton steps; classes weigh as in the labelled rows, not as in the sample."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y > 0, prior / max(y.mean(), 1e-9), (1 - prior) / max(1 - y.mean(), 1e-9))
    w, ridge = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1.0), 1e-3)
    for _ in range(30):
        p = sigmoid(x @ w)
        gradient = x.T @ (weight * (p - y)) + ridge * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
    # Quoted terms report abuse; they may count for less than half an own one, whatever the sample holds.
    w[2] = np.clip(w[2], 0, 0.4 * max(w[0], 0))
    return w


def toxicity_scorer(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Column:
    """Learn from labelled documents and return a column that scores ``text`` from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is unlabelled) for some
    rows of ``docs`` (``doc_id``, ``text``). At most ``per_label`` documents of
    either label are used. Null and empty texts get the score of a text without
    hits. Without any toxic label, all scores are near 0.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rate = float(labels.agg(F.avg("toxic")).first()[0] or 0)
    sample = labelled_sample(docs, labels, "toxic", per_label)
    lexicon = FuzzyLexicon(learn_terms(sample))

    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(hit_features(texts, lexicon)), pa.list_(pa.float64()))

    rows = sample.select("toxic", F.arrow_udf(features, "array<double>")("text").alias("x")).collect()
    x = np.array([r.x for r in rows]).reshape(-1, 5)
    weights = _fit_logistic(x, np.array([r.toxic for r in rows], float), rate) if rows else np.array([0, 0, 0, 0, 0, -10.0])

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(hit_features(texts, lexicon) @ weights[:-1] + weights[-1]))

    return F.arrow_udf(score, "double").asNondeterministic()("text")
