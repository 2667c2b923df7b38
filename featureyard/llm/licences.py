"""Licence notice detection with a paragraph classifier that runs on built-in Spark SQL functions.

A multinomial logistic regression on sparse word unigrams and bigrams gives each paragraph a probability for every
licence family and for ``unknown``. Positive examples are licence paragraphs and notices. Negative examples are corpus
paragraphs and sentences that negate, mention or merely resemble a licence grant. A temperature and a bias for the
unknown class are calibrated on held-out examples. A prediction is confirmed if the paragraph contains nearly all
bigrams of one of the predicted family's templates.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.llm import licence_texts
from featureyard.llm.licence_texts import PROPRIETARY, UNKNOWN, LicenceExample
from featureyard.llm.scratch import materialize
from featureyard.llm.tables import bounded_sample
from featureyard.operators.columns import with_computed_columns
from featureyard.session import create_local_df

# A paragraph ends at a line with no words or a line that ends a sentence. Other newlines are treated as line wraps.
PARAGRAPH_BREAK = r"\n(?:(?:[^\p{L}\p{N}\n]*+\n)++|(?<=[.!?]\r?\n))"

# Number of augmented variants per composed example and per non-composed example.
_COMPOSED_VARIANTS, _VARIANTS = 4, 24
# Minimum document frequency for an n-gram to get a weight. Every licence name and passage exceeds it.
_MIN_EXAMPLES = 12
_CALIBRATION_FOLDS = 6
_SCALES = [2 ** (step / 4) for step in range(-4, 5)]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-8, 9)]


@dataclass(frozen=True)
class LicenceModel:
    """``weights`` maps n-grams to per-class coefficients, omitting all-zero rows. Class 0 is ``unknown``."""

    classes: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    template_pairs: Sequence[Sequence[Sequence[str]]]

    def scan(
        self,
        docs: DataFrame,
        separator: str = PARAGRAPH_BREAK,
        min_probability: float = 0.5,
        min_match: float = 0.8,
    ) -> DataFrame:
        """Detect licences in each document's full text. Returns one row per input row, without a shuffle.

        ``findings`` lists the paragraphs whose top family has at least ``min_probability``. Each finding has a
        zero-based ``paragraph_no``, ``family``, ``probability``, ``template_match``, ``confirmed`` (whether the
        match reaches ``min_match``) and ``evidence`` (the probability times the highest matched bigram count among
        templates that reach ``min_match``).

        ``licence`` is the confirmed family with the most total evidence, with ties resolved to the last by name, and
        ``probability`` is the maximum over its confirmed findings. If nothing is confirmed, as with null or empty
        text, they are ``unknown`` and null. ``licences`` is the sorted list of confirmed families. Open licences
        often begin with "All rights reserved", so it includes ``proprietary`` only if that has the most evidence.
        IDs pass through unchanged, other columns are ignored, and empty input returns no rows.
        """
        paragraphs = F.split(
            F.coalesce(F.col("text").cast("string"), F.lit("")), separator
        )
        findings = F.transform(
            paragraphs,
            lambda text, index: self._finding(text, index, min_probability, min_match),
        )
        scanned = with_computed_columns(
            docs.select("doc_id", "text"), {"findings": F.array_compact(findings)}
        )
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        families = F.sort_array(F.array_distinct(confirmed["family"]))

        def summarize_family(family: Column) -> Column:
            matches = F.filter(confirmed, lambda finding: finding["family"] == family)
            return F.struct(
                _array_sum(matches["evidence"]),
                family.alias("name"),
                F.array_max(matches["probability"]).alias("top"),
            )

        best = F.col("best")
        return scanned.withColumn(
            "best", F.array_max(F.transform(families, summarize_family))
        ).select(
            "doc_id",
            F.coalesce(best["name"], F.lit(UNKNOWN)).alias("licence"),
            best["top"].alias("probability"),
            F.filter(
                families,
                lambda family: (family != PROPRIETARY) | (family == best["name"]),
            ).alias("licences"),
            "findings",
        )

    def scores(self, ngrams: Column) -> Column:
        """Compute per-class logits. Weights are looked up in a hash table, and each distinct n-gram counts once."""
        slots: list[dict] = [{} for _ in range(2 * len(self.weights) + 1)]
        for index, ngram in enumerate(self.weights):
            slots[zlib.crc32(ngram.encode()) % len(slots)][ngram] = index
        lookup = _array_literal(slots, "array<map<string, int>>")
        weights = _array_literal(list(self.weights.values()), "array<array<double>>")
        indices = F.transform(
            ngrams,
            lambda ngram: lookup[
                (F.crc32(ngram.cast("binary")) % len(slots)).cast("int")
            ][ngram],
        )
        return F.aggregate(
            F.array_distinct(F.array_compact(indices)),
            _array_literal(self.intercepts, "array<double>"),
            lambda acc, index: F.zip_with(
                acc, weights[index], lambda total, weight: total + weight
            ),
        )

    def _finding(
        self,
        text: Column,
        paragraph_no: Column,
        min_probability: float,
        min_match: float,
    ) -> Column:
        """Return a finding struct if the top class is a licence family that reaches ``min_probability``, else null."""
        classes = F.lit(list(self.classes))
        templates = _array_literal(self.template_pairs, "array<array<array<string>>>")

        def classify(ngrams: Column, scores: Column) -> Column:
            label = F.array_position(scores, F.array_max(scores)).cast("int") - 1
            probability = F.exp(F.array_max(scores) - _log_sum_exp(scores))

            def build_finding(matches: Column) -> Column:
                match_ratio = F.array_max(matches["share"])
                bigram_count = F.array_max(
                    F.filter(matches, lambda match: match["share"] >= min_match)[
                        "pairs"
                    ]
                )
                return F.struct(
                    paragraph_no.alias("paragraph_no"),
                    classes[label].alias("family"),
                    probability.alias("probability"),
                    match_ratio.alias("template_match"),
                    bigram_count.isNotNull().alias("confirmed"),
                    (probability * F.coalesce(bigram_count, F.lit(0))).alias(
                        "evidence"
                    ),
                )

            is_detected = (label > 0) & (probability >= min_probability)
            return F.when(
                is_detected,
                _let(_match_templates(templates[label], ngrams), build_finding),
            )

        return _let(
            _extract_ngrams(text),
            lambda ngrams: _let(
                self.scores(ngrams), lambda scores: classify(ngrams, scores)
            ),
        )


def fit_licence_model(
    docs: DataFrame,
    examples: Sequence[LicenceExample] | None = None,
    max_documents: int = 500,
    max_paragraphs: int = 4000,
) -> LicenceModel:
    """Train on ``examples`` (the built-in set by default), with corpus paragraphs as negatives.

    Negatives are sampled by hash: up to ``max_paragraphs`` from up to ``max_documents`` of ``docs``, excluding any
    that resemble a licence template. If ``docs`` is empty, the ``unknown`` examples are the only negatives.
    """
    examples = examples or licence_texts.build_examples()
    classes = [UNKNOWN, *sorted({example.family for example in examples} - {UNKNOWN})]
    rows = [
        (classes.index(family), text, composed) for family, text, composed in examples
    ]
    labelled = create_local_df(
        docs.sparkSession, rows, "label int, text string, composed boolean"
    ).coalesce(2)
    templates = labelled.filter("label > 0").select(
        "label", F.array_distinct(_pairs(_tokenize(F.col("text")))).alias("pairs")
    )
    template_rows = sorted(templates.filter(F.size("pairs") > 0).collect())
    template_pairs = [
        [bigrams for label, bigrams in template_rows if label == index]
        for index in range(len(classes))
    ]

    negatives = _sample_negative_paragraphs(
        bounded_sample(docs, max_documents), max_paragraphs, templates
    )
    dataset = materialize(
        negatives.unionByName(_augment_examples(labelled, classes)).repartition(
            4, "grams"
        )
    )
    train = dataset.filter("NOT held")
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", minDF=_MIN_EXAMPLES, binary=True
    ).fit(train)
    estimator = LogisticRegression(
        family="multinomial", regParam=0.001, elasticNetParam=0.2, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(train))
    coefficients = sorted(
        zip(
            vectorizer.vocabulary,
            lr_model.coefficientMatrix.toArray().T.round(3).tolist(),
        )
    )
    weights = {ngram: row for ngram, row in coefficients if any(row)}
    model = LicenceModel(
        classes,
        weights,
        lr_model.interceptVector.toArray().round(3).tolist(),
        template_pairs,
    )
    return _calibrate(model, dataset.filter("held"))


def _sample_negative_paragraphs(
    docs: DataFrame, max_paragraphs: int, templates: DataFrame
) -> DataFrame:
    texts = docs.select(
        F.explode(F.split("text", PARAGRAPH_BREAK)).alias("text")
    ).distinct()
    sampled = (
        texts.withColumn("id", F.xxhash64("text")).orderBy("id").limit(max_paragraphs)
    )
    paragraphs = materialize(
        sampled.select(
            "id", F.array_distinct(_extract_ngrams(F.col("text"))).alias("grams")
        )
    )
    bigrams = (
        templates.select("pairs")
        .distinct()
        .select(
            F.xxhash64("pairs").alias("template"),
            F.size("pairs").alias("size"),
            F.explode("pairs").alias("gram"),
        )
    )
    matches = paragraphs.select("id", F.explode("grams").alias("gram")).join(
        F.broadcast(bigrams), "gram"
    )
    notices = (
        matches.groupBy("id", "template", "size").count().filter("count > 0.7 * size")
    )
    is_holdout = F.pmod("id", F.lit(_CALIBRATION_FOLDS)) == 0
    return paragraphs.join(notices, "id", "left_anti").select(
        F.lit(0).alias("label"), is_holdout.alias("held"), "grams"
    )


def _augment_examples(examples: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Generate variants of each example, both unchanged and with added boilerplate and noise words.

    All variants of an example are assigned to the same side of the train/holdout split.
    """
    num_variants = F.when(F.col("composed"), _COMPOSED_VARIANTS).otherwise(_VARIANTS)

    def choose_by_hash(choices: Sequence[str], salt: int) -> Column:
        return _array_literal(choices, "array<string>")[
            F.pmod(F.hash("text", "turn", F.lit(salt)), F.lit(len(choices)))
        ]

    is_open_licence = ~F.lit(list(classes))[F.col("label")].isin(UNKNOWN, PROPRIETARY)
    noise_words = [
        choose_by_hash(licence_texts.NOISE_WORDS, salt) for salt in range(3, 11)
    ]
    augmented_text = F.concat_ws(
        " ",
        F.when(is_open_licence, choose_by_hash(licence_texts.RESERVATIONS, 0)),
        choose_by_hash(licence_texts.OPENINGS, 1),
        "text",
        choose_by_hash(licence_texts.CLOSINGS, 2),
        F.when(F.col("turn") % 2 == 0, F.concat_ws(" ", *noise_words)),
    )
    text = F.when(F.col("turn") % 4 == 1, F.col("text")).otherwise(augmented_text)
    is_holdout = F.col("composed") & (
        F.pmod(F.hash("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    variants = examples.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), num_variants))
    )
    return variants.select(
        "label",
        is_holdout.alias("held"),
        F.array_distinct(_extract_ngrams(text)).alias("grams"),
    )


def _calibrate(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Apply the logit scale and unknown-class bias that minimize holdout log loss, found by grid search."""
    scored = with_computed_columns(holdout, {"scores": model.scores(F.col("grams"))})
    grid = scored.withColumn("scale", F.explode(F.lit(_SCALES))).withColumn(
        "shift", F.explode(F.lit(_UNKNOWN_SHIFTS))
    )
    adjusted = F.transform(
        "scores",
        lambda score, i: score * F.col("scale") + F.col("shift") * (i == 0).cast("int"),
    )
    loss = _let(adjusted, lambda scores: _log_sum_exp(scores) - scores[F.col("label")])
    losses = grid.groupBy("scale", "shift").agg(F.sum(loss).alias("loss"))
    scale, shift, _ = losses.orderBy("loss", "scale", "shift").first() or (1, 0, None)
    return replace(
        model,
        weights={
            ngram: [round(scale * weight, 3) for weight in row]
            for ngram, row in model.weights.items()
        },
        intercepts=[
            scale * intercept + shift * (i == 0)
            for i, intercept in enumerate(model.intercepts)
        ],
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    return F.array_remove(
        F.split(
            F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
            r"[^\p{L}\p{N}]+",
        ),
        "",
    )


def _pairs(words: Column) -> Column:
    """Return the bigrams of a word array."""
    return _let(
        words,
        lambda tokens: F.transform(
            F.slice(tokens, 2, F.size(tokens)),
            lambda token, i: F.concat_ws(" ", tokens[i], token),
        ),
    )


def _extract_ngrams(text: Column) -> Column:
    return _let(_tokenize(text), lambda words: F.concat(words, _pairs(words)))


def _match_templates(templates: Column, ngrams: Column) -> Column:
    """Return the count (``pairs``) and fraction (``share``) of each template's bigrams that occur in ``ngrams``."""

    def match_template(bigrams: Column) -> Column:
        match_count = F.size(F.array_intersect(bigrams, ngrams))
        return _let(
            match_count,
            lambda count: F.struct(
                count.alias("pairs"), (count / F.size(bigrams)).alias("share")
            ),
        )

    return F.transform(templates, match_template)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _log_sum_exp(scores: Column) -> Column:
    return _let(
        F.array_max(scores),
        lambda max_score: max_score
        + F.log(_array_sum(F.transform(scores, lambda x: F.exp(x - max_score)))),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _array_literal(value: Sequence, schema: str) -> Column:
    """Encode nested lists as a single literal that Spark constant-folds during planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)
