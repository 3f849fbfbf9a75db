"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest

from riskspark.llm.line_dedup import remove_duplicate_lines
from tests.llm import corpus


def within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if first_mismatch is None:
        return True
    a, b = a[first_mismatch:], b[first_mismatch:]
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return max_edits > 0 and any(
        within_edit_distance(x, y, max_edits - 1) for x, y in suffix_pairs
    )


def brute_force(texts, max_edits, min_fuzzy_length):
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in texts if None not in row}):
        kept_lines, removed_indices = [], []
        for index, line in enumerate(text.split("\n")):
            candidates = (
                prev for prev in seen if min(len(prev), len(line)) >= min_fuzzy_length
            )
            if (
                line in seen
                or line.strip()
                and any(
                    within_edit_distance(prev, line, max_edits) for prev in candidates
                )
            ):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            seen |= {line} if line.strip() else set()
        results[doc_id] = ("\n".join(kept_lines), removed_indices)
    return results


def apply_random_edits(rng, line, num_edits, alphabet):
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("edits", "near_from"), [(0, 16), (1, 6), (2, 1)])
def test_removed_lines_match_brute_force(spark, edits, near_from):
    rng, alphabet = random.Random(edits), "aab é😀"
    base_lines = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 24))) for _ in range(60)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3), alphabet)
        for _ in range(600)
    ]
    lines += ["A line that every page of a site repeats."] * 300 + ["", " \t"] * 5
    lines += [f"Showing page {number} of the results" for number in range(150)]
    rng.shuffle(lines)
    ids = rng.sample(range(-500, 500), len(lines) // 5)
    texts = [
        (doc_id, "\n".join(lines[5 * n : 5 * n + 5])) for n, doc_id in enumerate(ids)
    ]
    edge_cases = [(600, None), (601, ""), (None, texts[0][1]), min(texts), max(texts)]

    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts + edge_cases)
    )
    rows = remove_duplicate_lines(docs, edits, near_from).collect()
    expected = brute_force(texts + edge_cases, edits, near_from) | {
        600: (None, []),
        None: (edge_cases[2][1], []),
    }
    assert len(rows) == len(
        texts + edge_cases
    ) and corpus.conflicting_columns_preserved(rows[0])
    for row in rows:
        assert (row.text, row.removed_lines) == expected[row.doc_id]


def test_removes_short_near_duplicate_lines_by_default(spark):
    texts = ["Next, please.\nMenu\na", "Next please.\n\nMenus\nb\nab\nHome"]
    rows = remove_duplicate_lines(
        corpus.make_documents(spark, enumerate(texts))
    ).collect()
    actual = {row.doc_id: (row.text, row.removed_lines) for row in rows}
    assert actual == {0: (texts[0], []), 1: ("\nHome", [0, 2, 3, 4])}


def test_very_long_lines_are_compared_without_truncation(spark):
    line = " ".join(corpus.words(random.Random(3), 30_000))
    variants = [
        line,
        line[:-1] + "!",
        f"#{line[:-9]}#{line[-8:]}",
        line[:90_000] + line[90_001:],
    ]
    rows = remove_duplicate_lines(
        corpus.make_documents(spark, enumerate(variants))
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        0: line,
        1: "",
        2: variants[2],
        3: "",
    }


def test_empty_input(spark):
    assert remove_duplicate_lines(corpus.make_documents(spark, [])).collect() == []
