"""Score documents for toxicity and detect toxic spans."""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm import arrays, crf
from linemill.llm.tasks import MIB, Columns, sanitized_text, with_batch_results
from linemill.llm.words import Words
from linemill.operators.ordering import top_rows
from linemill.sources.scratch import checkpoint_with_metrics

_LABEL_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = "score double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"

# A signal counts as evidence only if its rate exceeds the clean-text rate by this factor.
_LIFT = 3
# Minimum log-likelihood ratio for a cue feature to count as exceeding that lift.
_CUE_EVIDENCE = 5

# Toxic word density is measured per this many words, smoothed by adding as many to the word count.
_DENSITY_WORDS = 100
_CALIBRATION_RIDGE = np.array([0.001, 0.05, 0.05])

# Texts larger than this fraction of the byte budget are sampled last, from any remaining budget.
_FAIR_SHARE = 1 / 16


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic word tagger, with logistic regression weights that map its marginals to a text score.

    `clean_rate` is the mean marginal probability in clean text.
    """

    tagger: crf.Tagger
    clean_rate: float
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_docs: int = 5000,
    sample_bytes: int = 3 * MIB
) -> ToxicityModel:
    """Train a model from (doc_id, toxic) labels that mark documents as toxic (1) or clean (0).

    An optional `spans` label column of (start, end) character offsets provides word-level tags.
    Without spans, tags are inferred: words and stems in a toxic document are tagged if they are far
    more frequent in toxic documents than in clean ones.

    Training uses a stratified, hash-based sample of whole documents, limited per class to
    `sample_docs` documents and `sample_bytes` of text. Very long documents are sampled last so they
    cannot dominate. Scores are calibrated on out-of-fold predictions, reweighted to the true class
    proportions.

    Null labels and ids are ignored, a document with both labels is toxic, and identical texts are
    deduplicated. If there are no toxic examples, every score is near 0.
    """
    sample, class_sizes = _draw_sample(docs, labels, sample_docs, sample_bytes)
    is_toxic = np.asarray(sample["is_toxic"], bool)
    expected_counts, n_words = np.zeros((2, len(sample)))
    for fold in (0, 1):
        is_held_out = np.arange(len(sample)) % 2 == fold
        words = _tokenize(sample["text"].filter(is_held_out).combine_chunks())
        marginals = _fit_tagger(sample.filter(~is_held_out)).marginals(words)
        expected_counts[is_held_out] = arrays.row_sums(marginals, words.offsets)
        n_words[is_held_out] = words.counts
    clean_rate = expected_counts[~is_toxic].sum() / max(n_words[~is_toxic].sum(), 1)

    weights = (class_sizes / np.maximum(np.bincount(is_toxic, minlength=2), 1))[
        1 * is_toxic
    ]
    weights *= len(sample) / max(weights.sum(), 1)
    calibration = _calibrate(
        _calibration_features(expected_counts, n_words, clean_rate), is_toxic, weights
    )
    return ToxicityModel(_fit_tagger(sample), clean_rate, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns `score` (the probability that the text is toxic) and `toxic_spans`.

    A span covers consecutive words with a toxic probability above 0.5, and holds `start` and `end`
    character offsets and the mean `probability`. Null or empty texts get no spans and the baseline
    score. Keeps every row, overwrites columns with the same names, and does not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_batch_results(
        docs, partial(_score_batch, broadcast_model), _RESULT_SCHEMA
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def _score_batch(shared: Broadcast, texts: pa.Array) -> Columns:
    model, words = shared.value, _tokenize(texts)
    marginals = model.tagger.marginals(words)
    is_toxic_word = marginals > 0.5
    first, last = words.runs(is_toxic_word)
    lengths = last - first + 1
    means = (
        arrays.row_sums(marginals[is_toxic_word], arrays.lengths_to_offsets(lengths))
        / lengths
    )
    spans = words.char_spans(first, last)
    features = _calibration_features(
        arrays.row_sums(marginals, words.offsets), words.counts, model.clean_rate
    )
    return {
        "score": _logistic(features @ model.calibration),
        "toxic_spans": arrays.to_struct_list_array(
            words.texts_of(first), len(texts), **spans, probability=means
        ),
    }


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts))


def _calibration_features(
    expected_counts: np.ndarray, n_words: np.ndarray, clean_rate: float
) -> np.ndarray:
    """Build per-text features: an intercept and the log-scaled excess and density of toxic words.

    Only counts well above the clean-text rate contribute; otherwise any long text would look toxic.
    """
    excess = np.maximum(expected_counts - _LIFT * clean_rate * n_words, 0)
    density = excess / (1 + n_words / _DENSITY_WORDS)
    return np.column_stack([np.ones(len(excess)), np.log1p(excess), np.log1p(density)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression, adding the empty text as an extra clean example."""
    features = np.vstack([features, [1, 0, 0]])
    is_toxic, weights = np.append(is_toxic, False), np.append(weights, 1)

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        penalty = _CALIBRATION_RIDGE * coefficients
        loss = weights @ (np.logaddexp(0, logits) - is_toxic * logits)
        gradient = (weights * (_logistic(logits) - is_toxic)) @ features
        return loss + penalty @ coefficients / 2, gradient + penalty

    return crf.minimize(objective, np.full(features.shape[1], weights.sum()), steps=200)


def _draw_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return a stratified (is_toxic, text, spans) sample and the clean and toxic document totals."""
    spans = (F.col("spans") if "spans" in labels.columns else F.lit(None)).cast(
        _LABEL_SPANS_TYPE
    )
    labelled, metrics = checkpoint_with_metrics(
        labels.where(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(
            F.max(F.col("toxic").cast("boolean")).alias("is_toxic"),
            F.max(spans).alias("spans"),
        )
        .join(docs.select("doc_id").distinct(), "doc_id"),
        clean=F.count_if(~F.col("is_toxic")),
        toxic=F.count_if("is_toxic"),
    )
    class_samples = (
        labelled.where(F.col("is_toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
        for is_toxic in (False, True)
    )
    sampled_labels = reduce(DataFrame.union, class_samples)
    texts = (
        docs.select("doc_id", sanitized_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.octet_length("text") <= max_bytes)
        .groupBy("is_toxic", "text")
        .agg(F.max("spans").alias("spans"))
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("is_toxic").orderBy("draw")
    )
    is_long = F.octet_length("text") > max_bytes * _FAIR_SHARE
    sample = (
        top_rows(
            texts,
            [is_long, F.xxhash64("text")],
            max_docs,
            keys=["is_toxic"],
            name="draw",
        )
        .withColumn("so_far", cumulative_bytes)
        .where(F.col("so_far") <= max_bytes)
        .toArrow()
        .sort_by([("is_toxic", "ascending"), ("draw", "ascending")])
    )
    return sample, np.array([metrics["clean"], metrics["toxic"]])


def _fit_tagger(sample: pa.Table) -> crf.Tagger:
    words = _tokenize(sample["text"].combine_chunks())
    spans = sample["spans"].combine_chunks()
    in_toxic_doc = np.repeat(np.asarray(sample["is_toxic"], bool), words.counts)
    has_span_labels = np.repeat(np.asarray(spans.is_valid(), bool), words.counts)
    tags = _infer_tags(words, in_toxic_doc)
    if has_span_labels.any():
        tags = np.where(has_span_labels, _overlaps_spans(words, spans), tags)
    return crf.Tagger.fit(words, tags)


def _overlaps_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap any span in their text."""
    word_indices = np.arange(len(words))
    positions = {
        k: words.texts_of(word_indices) << 32 | v
        for k, v in words.char_spans(word_indices, word_indices).items()
    }
    text_keys = arrays.row_numbers(spans.value_lengths().fill_null(0)) << 32
    start, end = (
        np.asarray(field.fill_null(0)).clip(0) for field in spans.flatten().flatten()
    )
    word_start = np.searchsorted(positions["end"], text_keys | start, "right")
    word_end = np.searchsorted(positions["start"], text_keys | end.clip(max=2**32 - 1))
    return np.isin(
        word_indices, arrays.ranges(word_start, np.maximum(word_end - word_start, 0))
    )


def _infer_tags(words: Words, in_toxic_doc: np.ndarray) -> np.ndarray:
    """Tag words in toxic documents that have a cue: a spelling or prefix predictive of toxicity.

    Occurrences are deduplicated by their neighbouring words so copied passages add no evidence.
    Cues are selected greedily, strongest first, and covered words no longer count for other cues.
    """
    hashes = words.hashes()
    _, first_indices, vocab_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    context_hashes = (hashes + arrays.GOLDEN_GAMMA * np.roll(hashes, 1)) ^ np.roll(
        hashes, -1
    )
    unique_indices = np.unique(context_hashes + in_toxic_doc, return_index=True)[1]
    toxic_counts, clean_counts = (
        np.bincount(vocab_ids[unique_indices], mask[unique_indices], len(first_indices))
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    odds = _LIFT * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    baseline = odds / (1 + odds)

    # A cue needs at least this many toxic occurrences to reach the evidence threshold.
    min_support, cue_words, cues = _CUE_EVIDENCE / -np.log(baseline), [], []
    for values in crf.spelling_features(words, first_indices):
        feature_ids = np.unique(values, return_inverse=True)[1]
        cue_words.append(
            np.flatnonzero(
                np.bincount(feature_ids, toxic_counts)[feature_ids] >= min_support
            )
        )
        cues.append(values[cue_words[-1]])
    cue_words, cues = (
        np.concatenate(cue_words),
        arrays.factorize(np.concatenate(cues))[1],
    )

    has_cue = np.zeros(len(first_indices), bool)
    while len(cues):
        n_toxic, n_clean = (
            np.bincount(cues, counts[cue_words])
            for counts in (toxic_counts, clean_counts)
        )
        toxic_rate = np.clip(
            n_toxic / np.maximum(n_toxic + n_clean, 1), baseline, 1 - 1e-12
        )
        llr = n_toxic * np.log(toxic_rate / baseline) + n_clean * np.log(
            (1 - toxic_rate) / (1 - baseline)
        )
        if llr.max() < _CUE_EVIDENCE:
            break
        has_cue[cue_words[cues == llr.argmax()]] = True
        is_uncovered = ~has_cue[cue_words]
        cue_words, cues = cue_words[is_uncovered], cues[is_uncovered]
    return has_cue[vocab_ids] & in_toxic_doc
