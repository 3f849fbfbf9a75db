"""Tests for per-source token targets (against a water-filling reference) and sampling bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest

from riskspark.llm import jobs
from riskspark.llm.mixing import fixed_weights, mix_documents, plan_mix
from tests.llm import corpus

SCHEMA = "doc_id long, source string, text string"


def reference_token_targets(sizes, weights, total_share, max_copies):
    capped = {}
    while True:
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            s: remaining_budget * weights[s] / total_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in targets
            if targets[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    counts = {"web": 900, "Books": 300, "code": 200, "é": 150, "😀": 5, "\uffff": 260}
    counts |= {"": 90, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    regular_rows = [
        (n, source, "w\t" * rng.randint(1, 60)) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, "web", None),
        (-2, "web", " "),
        (-3, "silent", ""),
        (-4, "web", "w " * 9_000),
    ]
    return regular_rows + edge_cases


def test_standard_mix_meets_token_targets(spark, rows):
    rows = [*rows, rows[0], (None, "web", "no id")]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows, SCHEMA))
    plan = jobs.plan_standard_mix(docs).collect()
    sizes, by_source = Counter(), defaultdict(list)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    for row in plan:
        by_source[row.source].append(row)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_token_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )

    assert len(plan) == len(rows)
    for source, source_rows in by_source.items():
        rate = targets[source] / max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies - rate * (row.size > 0) for row in source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            r.size for r in source_rows
        )
    assert Counter(jobs.plan_standard_mix(docs.repartition(7)).collect()) == Counter(
        plan
    )


def test_emits_planned_number_of_copies_per_document(spark, rows):
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, [*rows, (None, None, "no id")], SCHEMA)
    )
    plan = plan_mix(
        docs, fixed_weights({"web": 1, None: 1}), total_share=0.8, most_copies=3
    )
    mixed = mix_documents(docs, plan).collect()
    expected = Counter(
        (row.doc_id, n) for row in plan.collect() for n in range(row.copies)
    )
    assert Counter((row.doc_id, row.copy_no) for row in mixed) == expected
    assert {row.source for row in mixed} == {"web", None} and (None, 2) in expected
    assert corpus.conflicting_columns_preserved(mixed[0])


def test_oversized_budget_caps_every_source_at_max_copies(spark, rows):
    plan = plan_mix(
        corpus.table(spark, rows, SCHEMA), fixed_weights({}, 1), total_share=5
    )
    assert all(row.taken == 2 * row.size for row in plan.collect())


def test_empty_input(spark):
    docs = corpus.table(spark, [], SCHEMA)
    assert mix_documents(docs, jobs.plan_standard_mix(docs)).collect() == []
