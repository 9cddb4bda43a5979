"""Language identification in two steps: the family, then the language within it."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.sampling import labelled_sample, sigmoid
from lakeforge.llm.words import pieces, text_bytes

SAMPLE_PER_LANGUAGE = 400
BUCKETS = 4096
PROFILE_ROWS = 256

#: Letters of A-Z in lower case and all bytes beyond ASCII; everything else is a gap.
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all runs of three bytes, and each text's bounds in them. A text starts after a gap."""
    data, offsets = text_bytes(texts)
    code, starts = _LETTER[data], offsets[:-1][np.diff(offsets) > 0]
    triple, before = code.copy(), code
    for factor in (155, 155 * 155):
        before = np.append(np.zeros(min(1, len(code)), np.uint32), before[:-1])
        before[starts] = 0
        triple += before * np.uint32(factor)
    return (triple * np.uint32(0x9E3779B1)) >> np.uint32(20), offsets


def profiles(texts: pa.Array) -> np.ndarray:
    """Square roots of the texts' bucket shares, one row per text."""
    buckets, offsets = letter_triples(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))
    counts = np.bincount(owner * BUCKETS + buckets, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _parts(texts: pa.Array) -> list[tuple[int, int]]:
    """Row ranges with bounded text and at most ``PROFILE_ROWS`` rows."""
    return [(k, min(k + PROFILE_ROWS, b)) for a, b in pieces(texts) for k in range(a, b, PROFILE_ROWS)]


def _profile(texts: pa.Array) -> pa.Array:
    rows = [row for a, b in _parts(texts) for row in profiles(texts.slice(a, b - a)).astype(np.float32)]
    return pa.array(rows, pa.list_(pa.float32()))


def _families(languages: list[str], centres: np.ndarray) -> list[list[str]]:
    """Join the two most similar groups until about the square root of their number is left."""
    groups = [[i] for i in range(len(languages))]
    unit = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    alike = unit @ unit.T
    while len(groups) > max(2, round(len(languages) ** 0.5)):
        a, b = max(combinations(range(len(groups)), 2), key=lambda p: alike[np.ix_(groups[p[0]], groups[p[1]])].mean())
        groups[a] += groups.pop(b)
    return [[languages[i] for i in sorted(g)] for g in groups]


def _linear_svm(x: np.ndarray, alike: np.ndarray, y: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss), for y of -1 and 1.

    The weights stay a combination of the rows of ``x``, whose products are in
    ``alike``, so a step costs no pass over the features.
    """
    alike = alike + 1  # the bias is one more feature that is always 1
    balance = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9)) / len(y)
    part = ahead = np.zeros(len(y))
    rate = 0.5 / (alike.diagonal().sum() * balance.max() + 1e-4)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (alike @ ahead))
        after = ahead + rate * (2 * balance * slack * y - 1e-4 * ahead)
        part, ahead = after, after + k / (k + 3) * (after - part)
    return np.append(part @ x, part.sum())


class LanguageModel:
    """Linear machines over letter-triple profiles: one per family, and one per pair of languages in a family."""

    def __init__(self, languages: list[str], profiles: np.ndarray) -> None:
        names = sorted(set(languages))
        label = np.array(languages)
        self.families = _families(names, np.array([profiles[label == n].mean(0) for n in names])) if len(names) > 1 else [names]
        alike = (profiles @ profiles.T).astype(np.float64)
        self.machines: list[np.ndarray] = []
        self.family_at: list[int] = []
        self.pair_at: dict[tuple[str, str], int] = {}
        if len(self.families) > 1:
            for family in self.families:
                self.family_at.append(len(self.machines))
                self.machines.append(_linear_svm(profiles, alike, np.where(np.isin(label, family), 1.0, -1.0)))
        for family in self.families:
            for a, b in combinations(family, 2):
                rows = (label == a) | (label == b)
                self.pair_at[a, b] = len(self.machines)
                self.machines.append(_linear_svm(profiles[rows], alike[np.ix_(rows, rows)], np.where(label[rows] == a, 1.0, -1.0)))

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and certainty (0 to 1) of every profile."""
        n = len(profiles)
        machines = np.array(self.machines).reshape(-1, BUCKETS + 1)
        margins = profiles @ machines[:, :-1].T + machines[:, -1]
        family, sure = np.zeros(n, int), np.ones(n)
        if self.family_at:
            of = margins[:, self.family_at]
            family, sure = of.argmax(1), sigmoid(3 * of.max(1))
        names, score = np.empty(n, object), np.zeros(n)
        for f, members in enumerate(self.families):
            votes, least = np.zeros((n, len(members))), np.full((n, len(members)), np.inf)
            for (a, b), at in self.pair_at.items():
                if a in members:
                    for name, margin in ((a, margins[:, at]), (b, -margins[:, at])):
                        k = members.index(name)
                        votes[:, k] += margin > 0
                        least[:, k] = np.minimum(least[:, k], margin)
            best = (votes + sigmoid(np.minimum(least, 30)) / 2).argmax(1)
            mine = family == f
            names[mine] = np.array(members, object)[best[mine]]
            score[mine] = sure[mine] * sigmoid(3 * np.minimum(least[np.arange(n), best], 20))[mine]
        return names, score


def language_predictor(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Column:
    """Learn from ``doc_id``, ``text`` and ``lang`` of ``docs``; return a column that predicts the language of ``text``.

    The column is a struct of ``lang`` and ``score`` (0 to 1). Up to
    ``per_language`` documents per language are used for learning; rows without
    ``lang`` teach nothing. Texts that are null or have no letter are ``und``
    with score 0, and so is every text if nothing could be learned.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    sample = labelled_sample(docs, docs, "lang", per_language).where(has_letter)
    rows = sample.select("lang", F.arrow_udf(_profile, "array<float>")("text").alias("x")).collect()
    model = LanguageModel([r.lang for r in rows], np.array([r.x for r in rows], np.float32)) if rows else None

    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        names, scores = [np.empty(0, object)], [np.empty(0)]
        for a, b in _parts(texts):
            name, score = model.predict(profiles(texts.slice(a, b - a)))
            names.append(name)
            scores.append(score)
        known = letters.to_numpy(zero_copy_only=False).astype(bool)
        name, score = np.where(known, np.concatenate(names), "und"), np.where(known, np.concatenate(scores), 0.0)
        return pa.StructArray.from_arrays([pa.array(name, pa.string()), pa.array(score)], ["lang", "score"])

    if model is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()("text", has_letter)
