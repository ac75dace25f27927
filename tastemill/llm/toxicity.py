"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on tokens labelled by spans. When only document-level labels are available,
:func:`label_tokens` derives the spans by tagging the words in toxic documents that are predictive
of toxicity. Features are hashes of each word and its prefixes, so the model also generalises to
unseen word forms.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import crf
from tastemill.llm.batches import run_starts, find_true_runs, text_blocks
from tastemill.llm.corpus import null_to_empty, sample_labels, texts
from tastemill.llm.expressions import sigmoid
from tastemill.llm.fitting import fit_logistic
from tastemill.llm.letters import SPACE, code_points, folding_table
from tastemill.llm.shipping import broadcast_with_class
from tastemill.llm.simhash import shingle_hashes
from tastemill.llm.words import Words
from tastemill.operators.skew import skew_join
from tastemill.scratch import materialise
from tastemill.vectors.arrays import (
    hash_integers,
    lengths_to_offsets,
    lengths_to_run_ids,
    runs,
    spread,
    to_list_array,
)

FEATURE_BITS = 22
PREFIXES = (4, 5, 6, 7)
_TEXT_BYTES = 1 << 20
_WINDOW_TOKENS = 16
_CHARACTERS_PER_WORD = 6
_SKETCH_DRAWS = 5
_SPANS = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Settings:
    """Sample size limits and thresholds for training.

    A word or prefix is considered toxic if the fraction of documents containing it that are toxic
    is at least ``precision``, and its log-likelihood ratio against the base rate is at least
    ``evidence``.
    """

    max_labelled: int = 50_000
    max_forms: int = 50_000
    max_windows: int = 40_000
    precision: float = 0.9
    evidence: float = 11.0
    penalty: float = 0.1


@dataclass(frozen=True)
class Tokens:
    """The case-folded alphanumeric tokens of a batch of texts.

    ``forms`` has one row of hashes per length in ``PREFIXES`` and one for the full tokens.
    ``starts``, ``ends`` and ``text_starts`` are code point positions in the concatenated texts.
    Consecutive ``offsets`` delimit the tokens of each text.
    """

    forms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Array, folding: np.ndarray) -> "Tokens":
        """Tokenize a block of valid UTF-8 texts."""
        chars, text_starts = code_points(block)
        chars = folding[chars]
        starts, lengths = find_true_runs(chars != SPACE, text_starts)
        first_idx = lengths_to_offsets(lengths)[:-1]
        positions = spread(np.zeros_like(lengths), lengths)
        hash_sums = np.append(
            np.uint64(0),
            np.cumsum(hash_integers(positions << 21 | chars[chars != SPACE])),
        )
        form_lengths = [*(np.minimum(lengths, prefix) for prefix in PREFIXES), lengths]
        start_sums = hash_sums[first_idx]
        forms = [
            hash_sums[first_idx + length] - start_sums + np.uint64(i)
            for i, length in enumerate(form_lengths)
        ]
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            np.array(forms).view(np.int64),
            starts,
            starts + lengths,
            text_starts,
            offsets,
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return lengths_to_run_ids(np.diff(self.offsets))

    def features(self) -> np.ndarray:
        """Return the hashed CRF feature indices, with one column per token."""
        return (self.forms & (1 << FEATURE_BITS) - 1).astype(np.int32)

    def among(self, forms: pd.Index) -> np.ndarray:
        """Return a mask of the tokens whose full hash or any prefix hash is in ``forms``."""
        return (
            (forms.get_indexer(self.forms.ravel()) >= 0)
            .reshape(self.forms.shape)
            .any(axis=0)
        )

    def spans(self, is_tagged: np.ndarray) -> pa.Array:
        """Return the start and end of each run of tagged tokens, grouped by text."""
        first_idx, lengths = find_true_runs(is_tagged, self.offsets)
        text_idx = np.searchsorted(self.offsets, first_idx, "right") - 1
        bounds = [
            self.starts[first_idx],
            self.ends[first_idx + lengths - 1],
        ] - self.text_starts[text_idx]
        spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
        return to_list_array(
            spans, np.bincount(text_idx, minlength=len(self.offsets) - 1)
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], folding: Broadcast
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for block in text_blocks(batches, _TEXT_BYTES):
        yield block, Tokens.of(block["text"], folding.value)


def _sanitise_texts(docs: DataFrame) -> DataFrame:
    return texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, _TEXT_BYTES):
        hashes, offsets = shingle_hashes(Words.of(block["text"]), 5)
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        for permutation in range(_SKETCH_DRAWS):
            minhashes = np.minimum.reduceat(
                hashes * (2 * permutation + 1), offsets[non_empty_idx]
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"].take(non_empty_idx), "least": minhashes}
            )


def _near_duplicate_weights(labelled: DataFrame) -> DataFrame:
    """Compute a ``weight`` per ``doc_id`` so that each near-duplicate cluster sums to about 1.

    Otherwise, every rare word in a heavily duplicated toxic text would appear to be toxic.
    """
    sketches = materialise(
        labelled.mapInArrow(_sketch_batches, "doc_id long, least long")
    )
    with_counts = skew_join(sketches, sketches.groupBy("least").count(), "least")
    return with_counts.groupBy("doc_id").agg((1 / F.median("count")).alias("weight"))


def _form_batches(
    batches: Iterator[pa.RecordBatch], folding: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block, tokens in _tokenize_batches(batches, folding):
        weights, is_toxic = block["weight"].to_numpy(), block["label"].to_numpy(
            zero_copy_only=False
        )
        for forms in tokens.forms:
            codes, unique_forms = pd.factorize(forms)
            pairs = np.sort(codes * len(block) + tokens.texts())
            starts, occurrences = runs(pairs)
            for min_count in (1, 2):
                form_idx, text_idx = np.divmod(
                    pairs[starts[occurrences >= min_count]], len(block)
                )
                group_starts = run_starts(form_idx)
                totals = (
                    np.add.reduceat((weights * mask)[text_idx], group_starts)
                    for mask in (is_toxic, ~is_toxic)
                )
                columns = [
                    unique_forms[form_idx[group_starts]],
                    np.full(len(group_starts), min_count),
                    *totals,
                ]
                yield pa.record_batch(columns, ["form", "times", "toxic", "clean"])


def find_toxic_forms(labelled: DataFrame, settings: Settings = Settings()) -> pd.Index:
    """Return the hashes of words and prefixes that are significantly associated with toxic texts.

    Occurring at least once and at least twice in a text are tested separately.
    ``labelled`` is a bounded sample of ``doc_id``, ``text`` and a boolean ``label``.
    """
    weighted = labelled.join(
        F.broadcast(materialise(_near_duplicate_weights(labelled))), "doc_id"
    )
    base_rate_sql = (
        "coalesce((sum(if(label, weight, 0)) + 1) / (sum(weight) + 2), 0.5D)"
    )
    base_rate = weighted.agg(F.expr(base_rate_sql)).first()[0]
    map_fn = partial(
        _form_batches,
        folding=broadcast_with_class(labelled.sparkSession, folding_table()),
    )
    counts = weighted.mapInArrow(
        map_fn, "form long, times long, toxic double, clean double"
    )
    counts = counts.groupBy("form", "times")
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    precision = F.expr("toxic / (toxic + clean)")
    log_likelihood_ratio = F.col("toxic") * F.log(precision / base_rate) + F.coalesce(
        F.col("clean") * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    toxic_forms = totals.where(
        (precision >= settings.precision) & (log_likelihood_ratio >= settings.evidence)
    )
    top_forms = toxic_forms.orderBy(log_likelihood_ratio.desc(), "form").limit(
        settings.max_forms
    )
    return pd.Index(top_forms.toArrow()["form"].to_numpy()).unique()


def _span_batches(
    batches: Iterator[pa.RecordBatch], folding: Broadcast, telling: pd.Index
) -> Iterator[pa.RecordBatch]:
    for block, tokens in _tokenize_batches(batches, folding):
        yield block.append_column("spans", tokens.spans(tokens.among(telling)))


def label_tokens(labelled: DataFrame, telling: pd.Index) -> DataFrame:
    """Derive ``spans`` from each document's ``label``, using the toxic form hashes in ``telling``.

    Toxic documents get spans over their matching tokens, and are dropped if there are none.
    Clean documents get no spans.
    """
    folding = broadcast_with_class(labelled.sparkSession, folding_table())
    map_fn = partial(_span_batches, folding=folding, telling=telling)
    toxic_docs = labelled.where("label").select("doc_id", "text")
    # Materialise, since two Python operators in one stage would double the workers per executor.
    tagged = materialise(
        toxic_docs.mapInArrow(map_fn, f"doc_id long, text string, spans {_SPANS}")
    )
    clean_docs = labelled.where("NOT label").select(
        "doc_id", "text", F.array().cast(_SPANS)
    )
    return tagged.where("size(spans) > 0").union(clean_docs)


def _window_batches(
    batches: Iterator[pa.RecordBatch],
    folding: Broadcast,
    rates: tuple,
    suspects: pd.Index,
) -> Iterator[pa.RecordBatch]:
    for block, tokens in _tokenize_batches(batches, folding):
        spans, text_idx = block["spans"].flatten(), tokens.texts()
        shift = np.repeat(
            tokens.text_starts[:-1], block["spans"].value_lengths().to_numpy()
        )
        starts, ends = (
            np.sort(spans.field(name).to_numpy() + shift) for name in ("start", "end")
        )
        tags = np.searchsorted(starts, tokens.ends) > np.searchsorted(
            ends, tokens.starts, "right"
        )

        positions = np.arange(len(text_idx)) - tokens.offsets[text_idx]
        window_starts = np.flatnonzero(positions % _WINDOW_TOKENS == 0)
        lengths = np.diff(np.append(window_starts, len(text_idx)))
        sample_keys = (
            hash_integers(
                hash_integers(block["seed"].to_numpy())[text_idx[window_starts]]
                ^ hash_integers(positions[window_starts])
            )
            / 2.0**64
        )
        is_informative = np.logical_or.reduceat(
            tags | tokens.among(suspects), window_starts
        )
        sample_keys /= np.where(is_informative, rates[1], rates[0])
        is_sampled = sample_keys < 1
        token_idx = spread(window_starts[is_sampled], lengths[is_sampled])
        lengths = lengths[is_sampled]
        features = tokens.features()[:, token_idx].T
        yield pa.record_batch(
            {
                "drawn": sample_keys[is_sampled],
                "features": to_list_array(
                    features.ravel(), lengths * len(tokens.forms)
                ),
                "tags": to_list_array(tags[token_idx], lengths),
            }
        )


def train_crf(
    tagged: DataFrame, settings: Settings = Settings(), suspects: Sequence[int] = ()
) -> crf.Crf:
    """Fit the CRF on rows of ``doc_id``, ``text`` and ``spans`` (start and end, in code points).

    A token is toxic if it overlaps a span. Training uses at most ``max_windows`` short token
    windows. Sampling is hash-based and stratified so that up to a quarter contain a toxic token
    or a hard negative, meaning a non-toxic occurrence of a form hash in ``suspects``.
    """
    normalised = tagged.select(
        F.xxhash64("doc_id", "text").alias("seed"),
        F.make_valid_utf8(null_to_empty()).alias("text"),
        F.coalesce(F.col("spans").cast(_SPANS), F.array()).alias("spans"),
    )
    n_chars, n_spans = normalised.agg(
        F.sum(F.length("text")), F.sum(F.size("spans"))
    ).first()
    estimated_windows = (n_chars or 0) / _WINDOW_TOKENS / _CHARACTERS_PER_WORD
    quarter_budget = settings.max_windows / 4
    rates = (
        3 * quarter_budget / max(estimated_windows, 1),
        quarter_budget / max(n_spans or 0, 1),
    )
    folding = broadcast_with_class(tagged.sparkSession, folding_table())
    map_fn = partial(
        _window_batches, folding=folding, rates=rates, suspects=pd.Index(suspects, int)
    )
    windows = normalised.mapInArrow(
        map_fn, "drawn double, features array<int>, tags array<boolean>"
    )
    sample = windows.orderBy("drawn").limit(settings.max_windows).toArrow()

    features, tags = (sample[name].combine_chunks() for name in ("features", "tags"))
    lengths = tags.value_lengths().to_numpy()
    return crf.fit(
        np.ascontiguousarray(
            features.flatten().to_numpy().reshape(-1, len(PREFIXES) + 1).T
        ),
        spread(np.zeros_like(lengths), lengths) == 0,
        tags.flatten().to_numpy(zero_copy_only=False),
        1 << FEATURE_BITS,
        settings.penalty,
    )


def _tag_batches(
    batches: Iterator[pa.RecordBatch], folding: Broadcast, field: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block, tokens in _tokenize_batches(batches, folding):
        text_idx = tokens.texts()
        marginals = field.value.marginals(
            tokens.features(), np.diff(text_idx, prepend=-1) > 0
        )
        max_marginals = np.zeros(len(block))
        np.maximum.at(max_marginals, text_idx, marginals)
        columns = {
            "doc_id": block["doc_id"],
            "n_words": np.diff(tokens.offsets),
            "peak": max_marginals,
            "mass": np.bincount(text_idx, marginals**2, len(block)).astype(float),
            "spans": tokens.spans(marginals >= 0.5),
        }
        yield pa.record_batch(columns)


def tag(docs: DataFrame, field: crf.Crf) -> DataFrame:
    """Run the CRF on each row and return ``n_words``, ``peak``, ``mass`` and ``spans``.

    ``peak`` is the maximum token marginal and ``mass`` is the sum of squared marginals, which
    downweights low-probability tokens. ``spans`` covers tokens with a marginal of at least 0.5.
    """
    spark = docs.sparkSession
    map_fn = partial(
        _tag_batches,
        folding=broadcast_with_class(spark, folding_table()),
        field=broadcast_with_class(spark, field),
    )
    schema = f"doc_id long, n_words long, peak double, mass double, spans {_SPANS}"
    return _sanitise_texts(docs).mapInArrow(map_fn, schema)


def _summary_features() -> list[Column]:
    return [F.col("peak"), F.log1p("mass"), F.log1p("n_words") / 10]


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF and the logistic calibration weights that map its marginals to a document score."""

    field: crf.Crf
    calibration: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Train on the ``toxic`` column of ``labels``, using at most ``max_labelled`` documents.

    Null labels and ids are ignored, duplicates are weighted to count about once, and conflicting
    labels resolve to toxic. With no labels, the model scores every text 0.5.
    """
    matched_labels = labels.select("doc_id", "toxic").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = materialise(sample_labels(matched_labels, "toxic", settings.max_labelled))
    labelled = materialise(_sanitise_texts(docs).join(F.broadcast(sample), "doc_id"))
    toxic_forms = find_toxic_forms(labelled, settings)
    crf_model = train_crf(label_tokens(labelled, toxic_forms), settings, toxic_forms)

    tagged = (
        tag(labelled, crf_model)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
    )
    table = (
        tagged.agg(F.max(F.array(*_summary_features())).alias("summary"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["summary"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_summary_features()))
    )
    return ToxicityModel(
        crf_model, fit_logistic(features, table["label"].to_numpy(), penalty=0.1)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row of ``docs``.

    The score depends only on the text. A null text is treated as empty and scores like a text with
    no toxic words. Texts are never truncated, and a token with a marginal of exactly 0.5 is toxic.
    Duplicate rows and null ids are scored normally, other columns are ignored, and empty input
    gives an empty result.
    """
    intercept, *weights = model.calibration.tolist()
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, _summary_features())),
        F.lit(intercept),
    )
    return tag(docs, model.field).select(
        "doc_id", sigmoid(log_odds).alias("score"), "spans"
    )
