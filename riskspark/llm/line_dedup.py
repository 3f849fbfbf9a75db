"""Exact and fuzzy line-level deduplication.

Two lines are within edit distance ``k`` only if deleting at most ``k`` characters from each makes
them equal (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries"). Each line
therefore emits the hashes of its deletion variants, a join on those hashes produces candidate
pairs, and the edit distance of each pair is verified.

Three lossless optimizations keep the cost linear. Exact duplicates are resolved first and emit no
variants. Lines that share no long segment with another line cannot be near duplicates and are also
skipped. Among lines with the same variant and deletion positions, only the earliest is joined against.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.arrays import as_lists
from riskspark.llm.expressions import has_words, let, split_lines
from riskspark.llm.joins import (
    apply_findings,
    filter_by_keys,
    salted_join,
    text_version_hash,
)
from riskspark.llm.text_arrays import code_points, splitmix64
from riskspark.llm.worker_memory import releases_memory
from riskspark.sources.workspace import materialize, materialize_with_cleanup

VARIANTS_PER_BATCH = 200_000


def _segment_keys(line: Column, length: Column, edits: int) -> Column:
    """Build blocking keys such that any two lines within ``edits`` edits share at least one.

    If the shorter line is split into ``edits + 1`` segments, at least one segment is unchanged and
    appears in the other line at one of a few offsets (Li et al., "Pass-Join").
    """
    keys = []
    for length_diff in range(edits + 1):
        shorter_length = length - length_diff
        for segment in range(edits + 1):
            start, end = (
                (shorter_length * n / (edits + 1)).cast("int")
                for n in (segment, segment + 1)
            )
            for shift in range(-segment, segment + 1):
                if abs(length_diff - shift) <= edits - segment:
                    substring = line.substr(start + shift + 1, end - start)
                    keys.append(F.xxhash64(shorter_length, F.lit(segment), substring))
    return F.array(*keys)


def generate_deletion_variants(
    chars: np.ndarray, edits: int, prior_gaps: tuple[int, ...] = ()
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, gaps)`` for a line and all its variants with up to ``edits`` deletions.

    ``chars`` holds the line's code points. A gap is the position in the variant where a character
    was deleted; each variant has one row of gaps in ascending order. The hash is a sum over
    (character, position) pairs, so two prefix sums give the hashes for every additional deletion.
    ``prior_gaps`` holds the deletions made so far in the recursion.
    """
    positions = np.arange(len(chars), dtype=np.uint64) << np.uint64(32)
    prefix_sums, shifted_sums = (
        np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(splitmix64(chars + positions - shift))]
        )
        for shift in (np.uint64(0), np.uint64(1 << 32))
    )
    if not prior_gaps:
        yield prefix_sums[-1:], np.zeros((1, 0), dtype=np.int64)
    if not edits:
        return
    gaps = np.arange(prior_gaps[-1] if prior_gaps else 0, len(chars))
    hashes = prefix_sums[gaps] + (shifted_sums[-1:] - shifted_sums[gaps + 1])
    yield hashes, np.column_stack(
        [*(np.full(len(gaps), gap) for gap in prior_gaps), gaps]
    )
    if edits > 1:
        for gap in gaps.tolist():
            yield from generate_deletion_variants(
                np.delete(chars, gap), edits - 1, (*prior_gaps, gap)
            )


def _explode_deletion_variants(lines: DataFrame, edits: int) -> DataFrame:
    """Return a row per ``place`` and ``variant``, with ``gaps`` encoded as distinct integers."""

    @releases_memory
    def generate_variant_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, n_buffered = [], 0
            for row_idx, line in enumerate(batch["line"].to_pylist()):
                for hashes, gaps in generate_deletion_variants(
                    code_points(line), edits
                ):
                    occurrence_idx = np.tril(
                        gaps[:, :, None] == gaps[:, None, :], -1
                    ).sum(axis=2)
                    columns = {
                        "place": batch["place"].take(np.full(len(hashes), row_idx)),
                        "variant": hashes.view(np.int64),
                        "gaps": as_lists(gaps * edits + occurrence_idx),
                    }
                    buffer.append(pa.record_batch(columns))
                    if (n_buffered := n_buffered + len(hashes)) >= VARIANTS_PER_BATCH:
                        yield pa.concat_batches(buffer)
                        buffer, n_buffered = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

    place_type = lines.schema["place"].dataType.simpleString()
    return lines.mapInArrow(
        generate_variant_batches, f"place {place_type}, variant long, gaps array<long>"
    )


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Check in linear time whether two code point arrays are at most ``edits`` edits apart."""
    if abs(len(a) - len(b)) > edits:
        return False
    mismatches = np.flatnonzero(a[: len(b)] != b[: len(a)])
    if not len(mismatches):
        return True
    a, b = a[mismatches[0] :], b[mismatches[0] :]
    suffix_pairs = (a[1:], b[1:]), (a[1:], b), (a, b[1:])
    return edits > 0 and any(
        is_within_edit_distance(*pair, edits - 1) for pair in suffix_pairs
    )


def _is_near_duplicate(left_col: str, right_col: str, edits: int) -> Column:
    # The built-in levenshtein takes quadratic time on long lines, even with a threshold.
    @F.arrow_udf("boolean")
    def check_edit_distance(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(left_lines.to_pylist(), right_lines.to_pylist(), strict=True)
        return pa.array(
            [
                is_within_edit_distance(code_points(a), code_points(b), edits)
                for a, b in pairs
            ]
        )

    return check_edit_distance(left_col, right_col)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return a row per non-blank ``line``, with a ``place`` key that sorts in corpus order."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", text_version_hash(), "text"
    )
    numbered_lines = F.posexplode_outer(split_lines("text")).alias("line_no", "line")
    return (
        texts.select(F.col("doc_id").cast("long"), "version", numbered_lines)
        .filter(has_words(F.col("line")))
        .select(F.struct("doc_id", "version", "line_no").alias("place"), "line")
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once."""
    duplicate_keys = materialize(
        df.groupBy(key).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    return salted_join(df, duplicate_keys, [key], ["place"]).drop("n_rows")


def _find_near_duplicate_lines(
    docs: DataFrame, first_occurrences: DataFrame, edits: int
) -> DataFrame:
    """Return the ``place`` of each distinct line that is a near duplicate of an earlier line."""
    segments = first_occurrences.select("place", F.explode("segments").alias("segment"))
    candidates = materialize(
        _filter_duplicate_keys(segments, "segment").select("place").distinct()
    )
    candidate_docs = filter_by_keys(
        docs, materialize(candidates.select("place.doc_id").distinct())
    )
    lines = materialize(
        filter_by_keys(_explode_lines(candidate_docs), candidates).hint("rebalance")
    )

    # Deleting any character in a run yields the same variant, so a match needs two different lines.
    variants = _explode_deletion_variants(lines, edits)
    place_hash = F.xxhash64("place")
    shared_variants = materialize(
        variants.groupBy("variant")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min(place_hash) < F.max(place_hash)).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    matches = materialize(
        salted_join(variants, shared_variants, ["variant"], ["place"]).drop("n_rows")
    )
    earliest_matches = matches.groupBy(
        "variant", F.col("gaps").alias("their_gaps")
    ).agg(F.min("place").alias("earlier"))
    # Deletions from both lines at the same gap count as one substitution; any other is one edit.
    candidate_pairs = materialize(
        salted_join(
            matches, earliest_matches, ["variant"], ["place"], counts=shared_variants
        )
        .filter(f"earlier < place AND size(array_union(gaps, their_gaps)) <= {edits}")
        .select("place", "earlier")
        .distinct()
    )
    pair_counts = candidate_pairs.groupBy("earlier").agg(F.count("*").alias("n_rows"))
    earlier_lines = lines.selectExpr("place AS earlier", "line AS earlier_line")
    return (
        salted_join(
            candidate_pairs, earlier_lines, ["earlier"], ["place"], counts=pair_counts
        )
        .join(lines, "place")
        .filter(_is_near_duplicate("line", "earlier_line", edits))
        .select("place")
    )


def find_duplicate_lines(
    docs: DataFrame, edits: int = 1, min_fuzzy_length: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``version`` and each document's duplicate line numbers as ``finding``."""
    if edits < 0:
        raise ValueError(f"edits must not be negative, not {edits}")
    docs, line, length = docs.select("doc_id", "text"), F.col("line"), F.col("length")
    segments = F.when(length >= min_fuzzy_length, _segment_keys(line, length, edits))
    # Identify each line by two hashes with different seeds.
    digest_cols = {
        "digest": F.xxhash64(line),
        "second_digest": F.xxhash64(F.lit(1), line),
    }
    with_length = _explode_lines(docs).withColumn("length", F.length(line))
    lines = materialize(
        with_length.withColumns({**digest_cols, "segments": segments}).drop(
            line, length
        )
    )
    distinct_lines = materialize(
        lines.groupBy(*digest_cols).agg(
            F.min("place").alias("earliest"),
            F.count("*").alias("n_rows"),
            F.first("segments").alias("segments"),
        )
    )
    duplicate_groups = distinct_lines.filter("n_rows > 1").drop("segments")
    with_earliest = salted_join(
        lines.drop("segments"), duplicate_groups, list(digest_cols), ["place"]
    )
    duplicates = with_earliest.filter("place > earliest").select("place")
    if edits:
        first_occurrences = distinct_lines.selectExpr("earliest AS place", "segments")
        duplicates = duplicates.union(
            materialize_with_cleanup(
                lambda: _find_near_duplicate_lines(docs, first_occurrences, edits)
            )
        )
    return duplicates.groupBy("place.doc_id", "place.version").agg(
        F.collect_set("place.line_no").alias("finding")
    )


def remove_duplicate_lines(
    docs: DataFrame, edits: int = 1, min_fuzzy_length: int = 1
) -> DataFrame:
    """Remove lines that match an earlier line exactly or within ``edits`` edits.

    An edit inserts, deletes or substitutes one character. Lines are ordered by document id, then
    line number, and an earlier line counts even if it is itself removed. Fuzzy matching also applies
    to short lines, where one edit can produce a different word; lines shorter than
    ``min_fuzzy_length`` only match exactly. Blank lines are always kept. A line of ``n`` characters
    has about ``n ** edits / edits!`` variants, so ``edits > 1`` is only practical for short lines.

    Returns every input row with its deduplicated ``text`` and the zero-based line numbers in
    ``removed_lines``. Rows with a null id or text are excluded from matching and left unchanged.

    Lines are compared without truncation, and empty text stays empty. Rows with the same id and
    text are treated as one document and get the same result. Empty input produces empty output.
    Other columns pass through unless their names collide with an output column.
    """

    def build_output_columns(removed_lines: Column) -> dict[str, Column]:
        def concat_retained_lines(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
            )
            return F.concat_ws(
                "\n", F.transform(retained_indices, lambda line_no: lines[line_no])
            )

        text = F.when(removed_lines.isNull(), F.col("text")).otherwise(
            let(split_lines("text"), concat_retained_lines)
        )
        line_numbers = F.coalesce(
            F.sort_array(removed_lines), F.array().cast("array<int>")
        )
        return {"text": text, "removed_lines": line_numbers}

    findings = materialize_with_cleanup(
        lambda: find_duplicate_lines(docs, edits, min_fuzzy_length)
    )
    return apply_findings(docs, findings, build_output_columns)
