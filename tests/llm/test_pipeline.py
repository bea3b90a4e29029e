"""The corpus pipeline stage by stage, and plain versions of what its numbers rest on."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedspark.llm import importance, mixing, sharding

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_flows_cost_no_more_than_any_other():
    rng = np.random.default_rng(5)
    for _ in range(25):
        supply, cost = rng.integers(0, 3, 3), rng.integers(0, 9, (3, 3)).astype(float)
        capacity = rng.multinomial(supply.sum(), [1 / 3] * 3) + rng.integers(0, 2, 3)
        units = np.repeat(np.arange(3), supply)
        fitting = (to for to in product(range(3), repeat=len(units)) if (np.bincount(to, minlength=3) <= capacity).all()) if len(units) else [()]
        least = min(sum(cost[a, b] for a, b in zip(units, to)) for to in fitting)
        flow = sharding.min_cost_flow(supply, capacity, cost)
        assert (flow.sum(1) == supply).all() and (flow.sum(0) <= capacity).all() and (flow * cost).sum() == least


def test_excess_is_shared_again_by_weight(spark):
    rng = np.random.default_rng(6)
    for _ in range(4):
        sizes = {name: int(rng.integers(1, 10 ** int(rng.integers(1, 6)))) for name in ["é", "a", "B", "zz", None, "m"][: int(rng.integers(1, 7))]}
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
        target, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
        while free:
            offered = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
            above = {s for s in free if offered[s] > 2 * sizes[s]}
            target |= {s: 2 * sizes[s] for s in above} or offered
            left -= sum(2 * sizes[s] for s in above)
            free = free - above if above else set()
        frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
        assert got == {s: pytest.approx(t) for s, t in target.items()}


@pytest.mark.parametrize("levels", [3, 10**9])
def test_the_highest_keys_are_kept(spark, levels):
    rng = np.random.default_rng(levels)
    keys = [float(v) if v else float("-inf") for v in rng.integers(0, levels, 4000)]
    frame = spark.createDataFrame(list(enumerate(keys)), "doc_id long, key double")
    order = sorted((i for i, k in enumerate(keys) if k > float("-inf")), key=lambda i: (-keys[i], i))
    for k in (0, 1, 1700, 4000):
        assert ids(importance.keep_highest(frame, k).where(F.col("kept"))) == sorted(order[:k])
