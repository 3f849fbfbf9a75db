"""Incremental multiset fingerprints of a text's paragraphs, supporting addition and subtraction.

Each paragraph (a non-blank line) is hashed to a wide vector, and the fingerprint is the lane-wise
sum of those vectors modulo a power of two (Bellare and Micciancio, "A New Paradigm for
Collision-free Hashing"). Paragraph order therefore does not matter, and a stored fingerprint can be
updated after an edit without reading the rest of the text.

A vector has two kinds of lanes. Identity lanes are uniform modulo 2**32 and make accidental
collisions practically impossible, but do not resist deliberate ones. Sketch lanes are +1 or -1
modulo 2**16, so their inner product estimates the number of paragraphs that two texts share. A
fingerprint is encoded as a string of hexadecimal lanes. Only built-in SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.expressions import has_words, let, split_lines, null_as_empty


class _LaneLayout(NamedTuple):
    """A layout of ``count`` lanes of ``digits`` hex digits each, starting at digit ``offset``."""

    offset: int
    count: int
    digits: int

    @property
    def modulus(self) -> int:
        return 16**self.digits

    def each(self, func: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.count - 1)), lambda lane: func(lane)
        )

    def written(self, sums: Column) -> Column:
        def to_hex(total: Column) -> Column:
            return F.lpad(F.hex(F.pmod(total, F.lit(self.modulus))), self.digits, "0")

        return F.lower(F.array_join(F.transform(sums, to_hex), ""))

    def read(self, fingerprint: Column) -> Column:
        def parse_lane(raw: Column, lane: Column) -> Column:
            digits = F.substring(raw, lane * self.digits + self.offset + 1, self.digits)
            return F.conv(digits.cast("string"), 16, 10).cast("long")

        # Cast to binary for random access; substring on a string scans from the start.
        return let(
            fingerprint.cast("binary"),
            lambda raw: self.each(lambda n: parse_lane(raw, n)),
        )


_IDENTITY_LANES = _LaneLayout(offset=0, count=16, digits=8)
_SKETCH_LANES = _LaneLayout(
    offset=_IDENTITY_LANES.count * _IDENTITY_LANES.digits, count=128, digits=4
)
_BITS_PER_HASH = 64


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. Null, empty or blank text gives all zeros."""

    def sum_by(items: Column, func: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            items, F.lit(0).cast("long"), lambda acc, item: acc + func(item)
        )

    def identity_sums(digests: Column) -> Column:
        def hash_lane(digest: Column, lane: Column) -> Column:
            return F.pmod(F.xxhash64(lane, digest), F.lit(_IDENTITY_LANES.modulus))

        return _IDENTITY_LANES.each(
            lambda lane: sum_by(digests, lambda digest: hash_lane(digest, lane))
        )

    def sign_sums(hashes: Column) -> Column:
        bits = F.sequence(F.lit(0), F.lit(_BITS_PER_HASH - 1))
        bit_counts = F.transform(
            bits, lambda bit: sum_by(hashes, lambda value: F.getbit(value, bit))
        )
        return F.transform(bit_counts, lambda n: 2 * n - F.size(hashes))

    def sketch_sums(digests: Column) -> Column:
        def hash_digests(seed: Column) -> Column:
            return F.transform(digests, lambda digest: F.xxhash64(-seed, digest))

        seeds = F.sequence(F.lit(1), F.lit(_SKETCH_LANES.count // _BITS_PER_HASH))
        return F.flatten(F.transform(F.transform(seeds, hash_digests), sign_sums))

    def encode(digests: Column) -> Column:
        identity = identity_sums(digests)
        sketch = sketch_sums(digests)
        return F.concat(
            _IDENTITY_LANES.written(identity), _SKETCH_LANES.written(sketch)
        )

    paragraphs = F.filter(split_lines(null_as_empty(text)), has_words)
    return let(
        F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))),
        encode,
    )


def _combine_fingerprints(left: Column, right: Column, sign: int) -> Column:
    parts = [
        lanes.written(
            F.zip_with(lanes.read(left), lanes.read(right), lambda a, b: a + sign * b)
        )
        for lanes in (_IDENTITY_LANES, _SKETCH_LANES)
    ]
    return F.when(left.isNotNull() & right.isNotNull(), F.concat(*parts))


def add(left: Column, right: Column) -> Column:
    """Return the fingerprint of both inputs' paragraphs combined, or null if either is null."""
    return let(
        F.array(left, right), lambda pair: _combine_fingerprints(pair[0], pair[1], 1)
    )


def subtract(left: Column, right: Column) -> Column:
    """Invert :func:`add`. Subtracting an absent paragraph gives a negative count, not an error."""
    return let(
        F.array(left, right), lambda pair: _combine_fingerprints(pair[0], pair[1], -1)
    )


def update_fingerprint(stored: Column, inserted: Column, deleted: Column) -> Column:
    """Add the paragraphs of ``inserted`` to a stored fingerprint and remove those of ``deleted``."""
    return subtract(add(stored, fingerprint(inserted)), fingerprint(deleted))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share, from 0 to 1.

    This is the Tanimoto coefficient of the sketch lanes. For texts without duplicate paragraphs it
    estimates Jaccard similarity with a standard error of about 0.05. Equal fingerprints give
    exactly 1, a blank text against a non-blank one gives 0, and a null fingerprint gives null.
    """
    half_modulus = _SKETCH_LANES.modulus // 2

    def decode_signed(stored: Column) -> Column:
        return F.transform(
            _SKETCH_LANES.read(stored),
            lambda n: (n + half_modulus) % _SKETCH_LANES.modulus - half_modulus,
        )

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def tanimoto(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        ratio = let(
            dot(a, b),
            lambda shared: F.try_divide(shared, dot(a, a) + dot(b, b) - shared),
        )
        return F.greatest(ratio, F.lit(0.0))

    estimate = let(F.array(decode_signed(left), decode_signed(right)), tanimoto)
    return F.when(left == right, 1.0).when(left != right, estimate)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column, computed independently from each row's full ``text``.

    Null, empty or blank text gives all zeros, and equal texts give equal fingerprints. Empty input
    produces an empty result. Other columns pass through, but an existing ``fingerprint`` column is
    overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint_groups(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one ``fingerprint`` over all paragraphs per ``by`` group, including duplicate rows.

    Use it to check that a corpus is unchanged after reordering, resharding or splitting into
    different documents. Map-side partial aggregation allows groups of any size. Null keys form
    their own group; without ``by``, empty input gives the all-zero fingerprint.
    """
    layouts = {"identity": _IDENTITY_LANES, "sketch": _SKETCH_LANES}
    keys = [f"key{n}" for n in range(len(by))]
    df = docs.select(*by, fingerprint("text")).toDF(*keys, "fingerprint")
    df = df.withColumns(
        {name: lanes.read(df.fingerprint) for name, lanes in layouts.items()}
    )

    def sum_lanes(name: str, lanes: _LaneLayout) -> Column:
        totals = (f"sum(CAST({name}[{n}] AS DECIMAL(18)))" for n in range(lanes.count))
        reduced = (
            f"BIGINT(coalesce({total}, 0) % {lanes.modulus})" for total in totals
        )
        return F.expr(f"array({', '.join(reduced)}) AS {name}")

    summed = df.groupBy(*keys).agg(
        *(sum_lanes(name, lanes) for name, lanes in layouts.items())
    )
    encoded = F.concat(*(lanes.written(F.col(name)) for name, lanes in layouts.items()))
    return summed.select(*keys, encoded).toDF(*by, "fingerprint")
