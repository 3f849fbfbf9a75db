"""Language identification with rejection of low-confidence predictions.

Each text is represented by the mean embedding of its hashed subwords and classified by a linear
softmax layer (Joulin et al., "Bag of Tricks for Efficient Text Classification"). Spark takes a
bounded sample of labelled texts and counts their subwords. The small model is then trained with
stochastic gradient descent, calibrated on held-out texts, and applied to all rows without a
shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.expressions import null_as_empty
from riskspark.llm.joins import filter_by_keys, unique_column_name
from riskspark.llm.shipping import PortableBroadcast
from riskspark.llm.subwords import NGRAM_LENGTHS, Subwords
from riskspark.llm.text_arrays import SLICE_BYTES, byte_lengths, slices, split_batches
from riskspark.llm.worker_memory import releases_memory
from riskspark.operators.ranking import plan_ordering
from riskspark.sources.workspace import materialize, scratch_scope

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Word counts of the excerpts trained on alongside each full text, to improve short-text accuracy.
EXCERPT_WORDS = (1, 3, 10, 30)
# One in this many sampled texts is held out for calibration.
CALIBRATION_SPLIT_DIVISOR = 5
# Quantization step: logits are stored as integer multiples of this value.
_LOGIT_STEP = 2.0**-16


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training.

    The sample has at most ``sample_texts`` distinct texts, taken round-robin across languages, with
    at most ``sample_cells`` subword count entries in total. The rejection threshold is tuned on the
    calibration set, where a misclassification costs as much as ``error_cost`` false rejections.
    """

    sample_texts: int = 4_000
    sample_cells: int = 30_000_000
    buckets: int = 2**17
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 2.0
    error_cost: float = 2.0
    seed: int = 42


def _pack_bucket_counts(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Losslessly compress sorted buckets and their counts. Most deltas and counts fit in a byte."""
    values = np.stack([np.diff(buckets, prepend=0), counts]).astype("<u4")
    return zlib.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


class _Example(NamedTuple):
    """A label and its subword counts, kept compressed between uses to save memory."""

    label: int
    packed: bytes

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Decompress and return the subword buckets and their counts."""
        byte_planes = np.frombuffer(zlib.decompress(self.packed), np.uint8).reshape(
            4, -1
        )
        deltas, counts = np.stack(byte_planes, axis=1).view("<u4").reshape(2, -1)
        return deltas.cumsum(dtype=np.int64), counts.astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Logits per language and subword bucket, precomputed from the embeddings and the classifier.

    A text's mean logits are scaled by ``sharpness * subwords ** growth``, because the same mean is
    stronger evidence in a longer text. Scores below ``least_score`` are rejected. Subwords not seen
    in training have zero logits, so a text in an unknown script gets a low score.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 1.0

    def probabilities(
        self, logit_sums: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each text's language probabilities from its summed logits and subword count."""
        scale = (
            self.sharpness
            * np.maximum(subword_counts, 1) ** (self.growth - 1)
            * _LOGIT_STEP
        )
        return _softmax(logit_sums * scale[:, None])


def _sample_text_hashes(
    labelled_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return the ``draw`` column, a hash of text and language, for each sampled text."""
    max_subwords = F.length("text").cast("long") * len(NGRAM_LENGTHS)
    cells = F.least(max_subwords, F.lit(settings.buckets)).alias("cells")
    texts_df = materialize(labelled_df.select("lang", "draw", cells).distinct())
    ranked_df = plan_ordering(texts_df, ["lang"], ["draw"], always_fine=0).rank(
        texts_df, "turn"
    )
    cumulative_cells = F.sum("cells").over(Window.orderBy("turn", "lang"))
    candidates_df = ranked_df.filter(F.col("turn") <= settings.sample_texts)
    sample_df = candidates_df.orderBy("turn", "lang").limit(settings.sample_texts)
    return sample_df.withColumn("cells", cumulative_cells).filter(
        f"cells <= {settings.sample_cells}"
    )[["draw"]]


def _build_examples(docs: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Collect compressed subword counts for the sampled texts (``part`` 0) and their excerpts."""
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    ).select(
        F.xxhash64(F.lit(settings.seed), "text", "lang").alias("draw"), "lang", "text"
    )

    @releases_memory
    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            subwords = Subwords(batch["text"], settings.buckets)
            rows = []
            for text_idx, keys in enumerate(batch.select(["draw", "lang"]).to_pylist()):
                n_words, rng = subwords.n_words(text_idx), np.random.default_rng(
                    abs(keys["draw"])
                )
                lengths = [
                    n_words,
                    *(length for length in EXCERPT_WORDS if length < n_words),
                ]
                for part, length in enumerate(lengths):
                    start = rng.integers(n_words - length + 1)
                    buckets, counts = subwords.bag(
                        text_idx, slice(start, start + length)
                    )
                    if len(buckets):
                        rows.append(
                            {
                                **keys,
                                "part": part,
                                "packed": _pack_bucket_counts(buckets, counts),
                            }
                        )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "draw long, lang string, part long, packed binary"
    with scratch_scope():
        sample_df = filter_by_keys(
            labelled_df, materialize(_sample_text_hashes(labelled_df, settings))
        ).dropDuplicates(["draw"])
        return sample_df.mapInArrow(count_subwords, schema).toArrow()


def _train_sgd(
    examples: list[_Example], n_languages: int, settings: TrainingSettings
) -> np.ndarray:
    """Train embeddings and classifier with per-example SGD and return their quantized product."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), dtype=np.float32)
    shape = n_languages, settings.dimensions
    classifier = rng.normal(0, settings.dimensions**-0.5, shape).astype(np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, example_idx in enumerate(order):
        label, (buckets, counts) = (
            examples[example_idx].label,
            examples[example_idx].bag(),
        )
        frequencies = counts / counts.sum()
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(classifier @ mean_embedding)
        error[label] -= 1
        learning_rate = settings.learning_rate * (1 - step / len(order))
        embeddings[buckets] = bucket_embeddings - frequencies[:, None] * (
            learning_rate * (error @ classifier)
        )
        # The classifier is updated at every step, so it uses a lower learning rate than embeddings.
        classifier -= np.outer(error, mean_embedding) * (learning_rate / 100)
    return np.rint(classifier @ embeddings.T / _LOGIT_STEP).astype(np.int32)


def _calibrate(
    model: LanguageModel, examples: list[_Example], error_cost: float
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss, then tune the rejection threshold."""
    # The threshold is never below the midpoint between chance level and a probability of 1.
    model = replace(model, least_score=(1 + 1 / len(model.languages)) / 2)
    if not examples:
        return model
    logit_sums = np.array(
        [model.logits[:, buckets] @ n for buckets, n in map(_Example.bag, examples)]
    )
    subword_counts = np.array(
        [n.sum() for _, n in map(_Example.bag, examples)], dtype=float
    )
    labels = np.array([e.label for e in examples])

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logit_sums, subword_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-3).mean()

    candidates = [
        replace(model, sharpness=float(sharpness), growth=growth)
        for growth in (0.0, 0.25, 0.5)
        for sharpness in np.geomspace(1 / 64, 16, 21)
    ]
    model = min(candidates, key=log_loss)
    probs = model.probabilities(logit_sums, subword_counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    # Only examples near the threshold affect it, so mislabelled high-score texts cannot raise it.
    cumulative_gain = np.cumsum(
        np.where(probs.argmax(axis=1)[order] == labels[order], 1, -error_cost)
    )
    rejected_scores = probs.max(axis=1)[order[cumulative_gain.argmax() + 1 :]]
    threshold = float(np.nextafter(rejected_scores.max(initial=0.0), 1.0))
    return replace(model, least_score=max(model.least_score, threshold))


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Other columns are ignored. Duplicate rows count once, and the model does not depend on row order
    or partitioning. If there are no usable rows, the returned model has no languages.
    """
    table = _build_examples(docs, settings)
    languages, labels = np.unique(
        table["lang"].to_numpy().astype(object), return_inverse=True
    )
    if not len(languages):
        return LanguageModel((), np.zeros((0, settings.buckets), dtype=np.int32))
    order = np.lexsort((table["part"].to_numpy(), table["draw"].to_numpy()))
    examples = [_Example(labels[row], table["packed"][row].as_py()) for row in order]
    # Stratify the split by language, so even a language with one text is in the training set.
    labels, is_full_text = labels[order], table["part"].to_numpy()[order] == 0
    text_ranks = np.zeros(len(labels), dtype=int)
    for label in range(len(languages)):
        text_ranks[labels == label] = np.cumsum(is_full_text[labels == label])
    held_out_mask = text_ranks % CALIBRATION_SPLIT_DIVISOR == 0
    train_examples = [
        e
        for e, is_held_out in zip(examples, held_out_mask, strict=True)
        if not is_held_out
    ]
    calibration_examples = [
        e for e, is_held_out in zip(examples, held_out_mask, strict=True) if is_held_out
    ]
    model = LanguageModel(
        tuple(languages), _train_sgd(train_examples, len(languages), settings)
    )
    return _calibrate(model, calibration_examples, settings.error_cost)


def _predict_top_language(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Return the most likely ``lang`` of each text, with its probability as ``score``."""
    subwords = Subwords(texts, model.logits.shape[1])
    probs = model.probabilities(subwords.sums(model.logits), subwords.counts())
    top_languages = pa.array(model.languages).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [top_languages, probs.max(axis=1)], ["lang", "score"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns by classifying each full ``text``.

    ``lang_pred`` is the most likely of the model's languages, with ties broken by code point order.
    ``score`` is its calibrated probability, and ``rejected`` flags scores below the threshold. Null
    texts and texts without letters get ``und`` with a score of 0 and are rejected, as are all texts
    if the model has no languages. Rows are processed independently.

    Empty texts count as having no letters, and duplicate rows get identical results. Empty input
    produces empty output. Other columns pass through unless an output column has the same name.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @F.arrow_udf("lang string, score double")
    @releases_memory
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slices(byte_lengths(texts), SLICE_BYTES)
            yield pa.concat_arrays(
                [
                    _predict_top_language(texts[chunk], broadcast_model.value)
                    for chunk in chunks
                ]
            )

    temp_col = unique_column_name(docs, "_language")
    prediction = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model.languages:
        # Mark the UDF as nondeterministic so that a filter on the result does not re-evaluate it.
        classified = classify.asNondeterministic()(null_as_empty("text"))
        prediction = F.when(F.col("text").rlike(LETTER_PATTERN), classified).otherwise(
            prediction
        )
    lang = F.col(temp_col)["lang"]
    score = F.col(temp_col)["score"]
    output_cols = {
        "lang_pred": lang,
        "score": score,
        "rejected": score < model.least_score,
    }
    return docs.withColumn(temp_col, prediction).withColumns(output_cols).drop(temp_col)
