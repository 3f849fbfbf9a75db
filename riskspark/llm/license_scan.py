"""Paragraph-level licence notice detection using a trained classifier and template matching.

A multinomial logistic regression on binary unigram and bigram features assigns each paragraph to
a licence family or to ``unknown``. Its probabilities are calibrated on held-out examples. A
prediction is confirmed if the paragraph contains most of the bigrams of one of that family's
notices. Spark ML fits the model; scanning is a single projection of built-in SQL functions and
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.sql import nested_literal, create_small_dataframe
from riskspark.llm.expressions import has_words, let, split_lines, null_as_empty
from riskspark.llm.joins import with_struct_fields
from riskspark.llm.license_notices import NOTICES
from riskspark.llm.samples import sample_by_hash, prefilter_by_hash
from riskspark.sources.workspace import materialize, scratch_scope

UNKNOWN = "unknown"

# One in this many examples is held out to tune the temperature and the bias towards ``unknown``.
CALIBRATION_SPLIT_DIVISOR = 5
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
TRAINING_ROWS_PER_TASK = 20_000
# Bias assigned to families with no training examples.
_MASKED_LOGIT = -100.0

# Sentence boundary detection ignores comment markers, quotes and separators around a line's words.
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
_SENTENCE_END_PATTERN = r"[.!?。！？][^\p{L}\p{N}.!?。！？]*+$"
_LOWERCASE_START_PATTERN = r"^[^\p{L}\p{N}]*+\p{Ll}"

Notices = Mapping[str, Sequence[str]]


def _words(text: Column) -> Column:
    """Tokenize into lowercase words, normalizing "licence" to "license" and every number to 0."""
    lowercased = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    normalized = F.regexp_replace(lowercased, "[0-9][0-9.]*", "0")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    """Return the word bigrams, skipping any that contain a null word."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(
        F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    )


def _ngrams(text: Column) -> Column:
    return let(
        _words(text), lambda words: F.array_distinct(F.concat(words, _bigrams(words)))
    )


def _template_coverage(template: Column, ngrams: Column) -> Column:
    return F.size(F.array_intersect(template, ngrams)) / F.size(template)


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(exp_logits, lambda x: x / denominator),
        )

    def exponentiate(all_logits: Column) -> Column:
        return F.transform(
            all_logits, lambda logit: F.exp(logit - F.array_max(all_logits))
        )

    return let(let(logits, exponentiate), normalize)


def _create_notices_dataframe(spark: SparkSession, notices: Notices) -> DataFrame:
    rows = [
        {"family": family, "text": text}
        for family, texts in notices.items()
        for text in texts
    ]
    return create_small_dataframe(spark, rows, "family STRING, text STRING")


@dataclass(frozen=True)
class LicenseModel:
    """Linear classifier with one ``weights`` row per n-gram and a ``bias``, both indexed by family.

    The first family is ``unknown``. For each family, ``templates`` holds the bigrams of each of its
    notices as indices into ``ngrams``.
    """

    families: list[str]
    ngrams: list[str]
    weights: list[list[float]]
    bias: list[float]
    templates: list[list[list[int]]]

    def features(self, paragraph: Column) -> Column:
        """Return the indices of the vocabulary n-grams found in a paragraph."""
        # Spark map lookups are linear scans, so hash the vocabulary into many small maps.
        buckets: list[dict[str, int]] = [{} for _ in range(2 * len(self.ngrams) + 1)]
        for lookup_index, ngram in enumerate(self.ngrams):
            buckets[crc32(ngram.encode()) % len(buckets)][ngram] = lookup_index
        hash_table = nested_literal(buckets, "ARRAY<MAP<STRING, INT>>")

        def lookup_index(ngram: Column) -> Column:
            return hash_table[
                (F.crc32(ngram.cast("binary")) % len(buckets)).cast("int")
            ][ngram]

        def to_feature_indices(tokens: Column) -> Column:
            candidates = F.concat(F.array_compact(tokens), _bigrams(tokens))
            return F.array_distinct(
                F.array_compact(F.transform(candidates, lookup_index))
            )

        known_words = F.transform(
            _words(paragraph), lambda w: F.when(lookup_index(w).isNotNull(), w)
        )
        return let(known_words, to_feature_indices)

    def logits(self, features: Column) -> Column:
        """Compute one logit per family."""
        weights = nested_literal(self.weights, "ARRAY<ARRAY<DOUBLE>>")
        return F.aggregate(
            features,
            nested_literal(self.bias, "ARRAY<DOUBLE>"),
            lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
        )

    def judge(self, paragraph: Column) -> Column:
        """Predict the ``family`` with its ``probability`` and ``template_match``; null if unknown.

        Ties are broken in favour of ``unknown``, then by code point order of the family name.
        """
        families = nested_literal(self.families, "ARRAY<STRING>")
        templates = nested_literal(self.templates, "ARRAY<ARRAY<ARRAY<INT>>>")

        def build_prediction(features: Column, logits: Column) -> Column:
            best_idx = (F.array_position(logits, F.array_max(logits)) - 1).cast("int")
            match_scores = F.transform(
                templates[best_idx],
                lambda template: _template_coverage(template, features),
            )
            prediction = F.struct(
                families[best_idx].alias("family"),
                F.array_max(_softmax(logits)).alias("probability"),
                F.coalesce(F.array_max(match_scores), F.lit(0.0)).alias(
                    "template_match"
                ),
            )
            return F.when((best_idx > 0) & (F.size(features) > 0), prediction)

        def predict(features: Column) -> Column:
            return let(
                self.logits(features), lambda logits: build_prediction(features, logits)
            )

        return let(self.features(paragraph), predict)


def generate_training_examples(
    docs: DataFrame,
    notices: Notices = NOTICES,
    n_variants: int = 60,
    background_paragraphs: int = 4_000,
    seed: int = 42,
) -> DataFrame:
    """Generate labelled paragraphs (``family``, ``text``) for an unlabelled corpus.

    Each notice is augmented into ``n_variants`` examples by trimming its ends or adding noise
    words. The ``unknown`` examples are notice fragments and up to ``background_paragraphs``
    distinct corpus paragraphs, sampled one per document. Corpus paragraphs that contain at least
    half the bigrams of any notice are excluded.
    """
    notices_df = _create_notices_dataframe(docs.sparkSession, notices).withColumn(
        "words", _words(F.col("text"))
    )
    notice_rows = notices_df.select(
        "words", _bigrams(F.col("words")).alias("pairs")
    ).collect()
    all_words = nested_literal(
        [word for notice in notice_rows for word in notice.words], "ARRAY<STRING>"
    )
    templates = nested_literal(
        [notice.pairs for notice in notice_rows if notice.pairs], "ARRAY<ARRAY<STRING>>"
    )

    def random_int(salt: int, position: Column, upper_bound: Column | int) -> Column:
        hash_value = F.xxhash64(F.lit(seed), F.lit(salt), "text", "variant", position)
        return F.pmod(hash_value, F.lit(upper_bound)).cast("int")

    def sample_noise_words(salt: int, max_words: int) -> Column:
        positions = F.slice(
            F.sequence(F.lit(1), F.lit(max_words)),
            1,
            random_int(salt, F.lit(0), max_words + 1),
        )
        return F.transform(
            positions, lambda n: all_words[random_int(salt, n, F.size(all_words))]
        )

    variants_df = notices_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(n_variants - 1)))
    )
    # Notices vary most at the start. Only long ones still name their licence with the end trimmed.
    length = F.size("words")
    is_intact = F.col("variant") % 2 == 0
    trim_budget = F.when(is_intact, 0).otherwise(F.greatest(length - 4, F.lit(0)))
    head_trim = random_int(0, F.lit(0), F.least(trim_budget, F.lit(4)) + 1)
    tail_trim = F.when(trim_budget >= 8, random_int(0, F.lit(1), 3)).otherwise(0)
    trimmed = F.slice("words", head_trim + 1, length - head_trim - tail_trim)
    fragment = F.slice(
        "words", random_int(1, F.lit(0), length) + 1, F.least(length - 1, F.lit(2))
    )
    # The variant tag prevents deduplication of identical examples, so notices have equal weight.
    variant_tag = F.concat(F.lit("v"), "variant")
    positives_df = variants_df.select(
        "family",
        F.concat_ws(" ", trimmed, variant_tag, sample_noise_words(2, 3)).alias("text"),
    )
    negatives_df = variants_df.select(
        F.lit(UNKNOWN),
        F.concat_ws(" ", fragment, variant_tag, sample_noise_words(3, 6)),
    )

    def sample_paragraph(paragraphs: Column) -> Column:
        index = F.pmod(
            F.xxhash64(F.lit(seed), "text"), F.greatest(F.size(paragraphs), F.lit(1))
        )
        return F.get(paragraphs, index.cast("int"))

    def resembles_notice(bigrams: Column) -> Column:
        return F.exists(
            templates, lambda template: _template_coverage(template, bigrams) >= 0.5
        )

    sample_hash = F.xxhash64(F.lit(seed), "text")
    paragraph = let(F.filter(split_lines("text"), has_words), sample_paragraph)
    candidates_df = prefilter_by_hash(
        docs.select("text"), sample_hash, background_paragraphs
    )
    paragraphs_df = candidates_df.select(paragraph.alias("text")).dropna().distinct()
    background_df = paragraphs_df.orderBy(sample_hash).limit(background_paragraphs)
    background_df = background_df.filter(
        ~let(let(_words(F.col("text")), _bigrams), resembles_notice)
    )
    return positives_df.union(negatives_df).union(
        background_df.select(F.lit(UNKNOWN), "text")
    )


def _calibrate(model: LicenseModel, held_out_df: DataFrame) -> LicenseModel:
    """Return the model with the temperature and ``unknown`` bias that minimize held-out loss."""
    param_grid = [
        {"temperature": t, "lean": b} for t in TEMPERATURES for b in UNKNOWN_BIASES
    ]
    scaled_logits = F.transform(
        "logits",
        lambda z, i: z / F.col("temperature")
        + F.when(i == 0, F.col("lean")).otherwise(0),
    )
    best_params = (
        held_out_df.select(
            "label", model.logits(model.features(F.col("text"))).alias("logits")
        )
        .select(
            "*",
            F.inline(
                nested_literal(
                    param_grid, "ARRAY<STRUCT<temperature DOUBLE, lean DOUBLE>>"
                )
            ),
        )
        .groupBy("temperature", "lean")
        .agg(
            F.avg(-F.log(_softmax(scaled_logits)[F.col("label")] + 1e-12)).alias("loss")
        )
        .orderBy(F.round("loss", 9), "temperature", "lean")
        .first()
    )
    if best_params is None:
        return model
    bias = [z / best_params.temperature for z in model.bias]
    weights = [[z / best_params.temperature for z in row] for row in model.weights]
    return replace(model, weights=weights, bias=[bias[0] + best_params.lean, *bias[1:]])


def fit_license_model(
    examples: DataFrame, notices: Notices = NOTICES, max_samples: int = 100_000
) -> LicenseModel:
    """Train a model on at most ``max_samples`` distinct (``family``, ``text``) rows.

    The vocabulary is limited to the n-grams of ``notices``, so the model stays small regardless of
    the training data. Rows with a null, or with a family that is neither in ``notices`` nor
    ``unknown``, are ignored. Raises ``ValueError`` if there are fewer than two families to train on.
    """
    families = [UNKNOWN, *sorted(notices)]
    notice_rows = (
        _create_notices_dataframe(examples.sparkSession, notices)
        .select("family", _ngrams(F.col("text")).alias("ngrams"))
        .collect()
    )
    ngrams = sorted({ngram for notice in notice_rows for ngram in notice.ngrams})
    templates: list[list[list[int]]] = [[] for _ in families]
    for notice in notice_rows:
        if bigram_indices := [
            ngrams.index(ngram) for ngram in notice.ngrams if " " in ngram
        ]:
            templates[families.index(notice.family)].append(bigram_indices)

    label = (
        F.array_position(
            nested_literal(families, "ARRAY<STRING>"), F.col("family")
        ).cast("int")
        - 1
    )
    valid_df = examples.select(label.alias("label"), "text").filter(
        "label >= 0 AND text IS NOT NULL"
    )
    sample_hash = F.xxhash64("label", "text")
    with scratch_scope():
        sample_df = materialize(
            sample_by_hash(materialize(valid_df), sample_hash, max_samples)
        )
        is_held_out = F.pmod(sample_hash, F.lit(CALIBRATION_SPLIT_DIVISOR)) == 0
        train_df = sample_df.filter(~is_held_out)
        n_rows, n_labels = train_df.selectExpr(
            "count(*)", "size(collect_set(label))"
        ).first()
        if n_labels < 2:
            raise ValueError("training needs examples of at least two families")
        vectorizer = CountVectorizerModel.from_vocabulary(
            ngrams, "ngrams", "features", binary=True
        )
        repartitioned_df = train_df.repartition(n_rows // TRAINING_ROWS_PER_TASK + 1)
        features_df = vectorizer.transform(
            repartitioned_df.withColumn("ngrams", _ngrams(F.col("text")))
        )
        lr_model = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=50
        ).fit(features_df)

        n_missing = len(families) - lr_model.numClasses
        weights = [
            row + [0.0] * n_missing
            for row in lr_model.coefficientMatrix.toArray().T.tolist()
        ]
        bias = [
            max(z, _MASKED_LOGIT) for z in lr_model.interceptVector.toArray().tolist()
        ]
        model = LicenseModel(
            families, ngrams, weights, bias + [_MASKED_LOGIT] * n_missing, templates
        )
        return _calibrate(model, sample_df.filter(is_held_out))


def _group_lines_into_paragraphs(lines: Column) -> Column:
    """Return the line numbers of each paragraph, with no limit on paragraph length.

    A paragraph ends at a line without words, or with a line that ends a sentence.
    """

    def is_paragraph_end(n: Column) -> Column:
        has_continuation = F.get(lines, n + 1).rlike(_LOWERCASE_START_PATTERN)
        ends_sentence = lines[n].rlike(_SENTENCE_END_PATTERN) & ~has_continuation
        return (
            (n == F.size(lines) - 1)
            | ~lines[n].rlike(_ALPHANUMERIC_PATTERN)
            | ends_sentence
        )

    def split_paragraphs(end_lines: Column) -> Column:
        def get_line_numbers(end: Column, paragraph_idx: Column) -> Column:
            start = F.coalesce(F.get(end_lines, paragraph_idx - 1) + 1, F.lit(0))
            return F.filter(
                F.sequence(start, end), lambda n: lines[n].rlike(_ALPHANUMERIC_PATTERN)
            )

        return F.transform(end_lines, get_line_numbers)

    return let(
        F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_paragraph_end),
        split_paragraphs,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, least_match: float = 0.7
) -> DataFrame:
    """Scan each ``text`` and add its licence ``notices``, ``licenses`` and primary ``license``.

    ``notices`` lists every line that the model assigns to a family, with its zero-based line number
    (as ``paragraph``), probability, template match score and a ``confirmed`` flag that is true if
    the score is at least ``least_match``. A multi-line paragraph is also classified as a whole. If
    it is confirmed and scores higher than its individual lines of the same family, it replaces them
    and is reported under its first line number.

    ``licenses`` lists the confirmed families in code point order. ``license`` is the family of the
    best-matching confirmed notice, with ties going to the earliest. It is ``unknown`` if no notice
    is confirmed, including for null or empty text. Rows are processed independently.

    Texts are never truncated, and duplicate rows get identical results. Empty input produces empty
    output. Other columns pass through unless an output column has the same name.
    """

    def detect_notice(paragraph: Column, line_number: Column) -> Column:
        def annotate(prediction: Column) -> Column:
            confirmed = prediction["template_match"] >= least_match
            return prediction.withField("paragraph", line_number).withField(
                "confirmed", confirmed
            )

        return let(model.judge(paragraph), annotate)

    def merge_notices(paragraph_notice: Column, line_notices: Column) -> Column:
        def is_same_family(notice: Column) -> Column:
            return notice["family"] == paragraph_notice["family"]

        best_line_score = F.array_max(
            F.filter(line_notices, is_same_family)["template_match"]
        )
        is_better = paragraph_notice["template_match"] > F.coalesce(
            best_line_score, F.lit(0.0)
        )
        merged = F.concat(
            F.array(paragraph_notice),
            F.filter(line_notices, lambda notice: ~is_same_family(notice)),
        )
        return F.when(paragraph_notice["confirmed"] & is_better, merged).otherwise(
            line_notices
        )

    def scan_text(lines: Column) -> Column:
        def scan_paragraph(line_numbers: Column) -> Column:
            line_notices = F.array_compact(
                F.transform(line_numbers, lambda n: detect_notice(lines[n], n))
            )
            paragraph_text = F.concat_ws(
                " ", F.transform(line_numbers, lambda n: lines[n])
            )
            paragraph_notice = F.when(
                F.size(line_numbers) > 1,
                detect_notice(paragraph_text, F.get(line_numbers, 0)),
            )
            return let(
                paragraph_notice,
                lambda notice: let(
                    line_notices, lambda per_line: merge_notices(notice, per_line)
                ),
            )

        return F.flatten(
            F.transform(_group_lines_into_paragraphs(lines), scan_paragraph)
        )

    def summarize(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        match_scores = confirmed["template_match"]
        best_position = F.array_position(match_scores, F.array_max(match_scores))
        primary_license = F.get(confirmed["family"], (best_position - 1).cast("int"))
        return F.struct(
            F.coalesce(primary_license, F.lit(UNKNOWN)).alias("license"),
            F.sort_array(F.array_distinct(confirmed["family"])).alias("licenses"),
            notices.alias("notices"),
        )

    notices = let(split_lines(null_as_empty("text")), scan_text)
    return with_struct_fields(
        docs, let(notices, summarize), ["license", "licenses", "notices"]
    )
