"""Linked contacts, customer segments and product pairs. Hand-made rows are invented for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lakeforge.operators.graph import connected_groups
from lakeforge.plans import identities, marketing
from tests.compare import assert_same_bag


def _brute_groups(links):
    group = {x: x for link in links for x in link}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_connected_groups_follow_chains(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1300), 120)
    links = [*itertools.pairwise(chain), *((rng.randrange(90), rng.randrange(90)) for _ in range(50)), (500, 500), (7, 501), (501, 7), *((600, 601 + i) for i in range(40))]
    found = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(tuple(r) for r in found) == sorted((n, g) for n, g in _brute_groups([x for x in links if x[0] != x[1]]).items())
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_contact_identity_groups(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/contact_profiles.parquet").select("profile_id", "custid", "email", "phone").collect()
    first, links = {}, []
    for r in rows:
        email = (r.email or "").strip(" ").lower()
        digits = re.sub("[^0-9]", "", r.phone or "")
        digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
        keys = [("c", r.custid)] if r.custid is not None else []
        keys += [("e", email)] if email.count("@") == 1 and email[0] != "@" and "." in email.split("@")[1] else []
        keys += [("p", digits)] if len(digits) == 10 else []
        links += [(first.setdefault(k, r.profile_id), r.profile_id) for k in keys]
    group = {r.profile_id: r.profile_id for r in rows} | _brute_groups(links)
    sizes = Counter(group.values())
    found = {tuple(r) for r in identities.contact_identity_groups(spark, small_dir).collect()}
    assert found == {(p, g, sizes[g]) for p, g in group.items()}


def _lloyd(x, rng):
    centres = x[rng.choice(len(x), 5, replace=False)]
    for _ in range(60):
        own = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        centres = np.array([x[own == k].mean(0) if (own == k).any() else centres[k] for k in range(5)])
    return ((x - centres[own]) ** 2).sum()


def test_customer_spend_segments(spark, small_dir, tmp_path):
    out = str(tmp_path / "segments")
    found = marketing.customer_spend_segments(spark, small_dir, out)
    assert_same_bag(found.drop("segment"), small_dir, marketing.SPENDING_BEHAVIOUR_SQL)
    rows = found.toPandas()
    total = np.maximum(rows.total_amount.astype(float), 0)
    x = np.column_stack([rows.recency_days, np.log(rows.txn_count), np.log1p(total)]).astype(float)
    x = (x - x.mean(0)) / x.std(0)
    own = rows.segment.to_numpy()
    assert set(own) == set(range(5))
    centres = np.array([x[own == k].mean(0) for k in range(5)])
    far = ((x[:, None] - centres[None]) ** 2).sum(2)
    assert (far.argmin(1) != own).mean() <= 0.01
    rng = np.random.default_rng(0)
    assert far[np.arange(len(x)), own].sum() <= 1.25 * min(_lloyd(x, rng) for _ in range(20))
    again = marketing.assign_segments(PipelineModel.load(os.path.join(out, "model")), found.drop("segment"))
    assert {tuple(r) for r in again.select("custno", "segment").collect()} == set(zip(rows.custno, rows.segment))


def test_product_affinity_pairs(spark, small_dir):
    assert_same_bag(marketing.product_affinity_pairs(spark, small_dir), small_dir, marketing.PRODUCT_AFFINITY_PAIRS_SQL)


@pytest.mark.parametrize("block", [64, 3])
def test_large_baskets_are_paired_once(spark, block):
    baskets = {1: "abcdefghijk", 2: "az", 3: "q"}
    rows = [(b, p) for b, products in baskets.items() for p in products]
    found = marketing.product_pairs(spark.createDataFrame(rows, "basket long, product string"), ["basket"], block).collect()
    expected = Counter(pair for products in baskets.values() for pair in itertools.combinations(products, 2))
    assert {(r.product_a, r.product_b): r.baskets for r in found} == expected and len(found) == len(expected)
