"""Score document quality by co-training (Blum and Mitchell, 1998).

One classifier uses only the document text, and the other only page metadata: source, language and size. In each round
(exchange), both score every unlabelled document and pass their high-confidence predictions to the other as
pseudo-labels. The two views are calibrated on held-out labels, and their log-odds are then combined.

Features are computed once and materialized; each round scans that table without a shuffle. The models are fitted on at
most ``max_labelled`` labelled documents, plus ``per_exchange`` pseudo-labelled documents per view and round.
"""

import logging
import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from pacetally.llm.corpus import label_sample
from pacetally.llm.logistic import fit_logistic, sigmoid
from pacetally.llm.workers import flatten_bytes, prepare_workers
from pacetally.sources.scratch import Workspace, cut_lineage

VIEWS = ("content", "metadata")
BYTE_FEATURES = 129
WORD_FEATURES = 128
SHAPE_FEATURES = 7
CONTENT_FEATURES = BYTE_FEATURES + WORD_FEATURES + SHAPE_FEATURES
SOURCE_SLOTS = 128
LANGUAGE_SLOTS = 32
SIZE_SLOTS = 48
CALIBRATION_EVERY = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoTraining:
    """Co-training settings. A view emits a pseudo-label only if its calibrated probability reaches ``confidence``."""

    max_labelled: int = 16_000
    exchanges: int = 3
    per_exchange: int = 1000
    confidence: float = 0.9


DEFAULT_TRAINING = CoTraining()


def content_features(text: bytes | None) -> bytes:
    """Return byte frequencies, hashed word frequencies, and length and repetition statistics as packed float16."""
    text = text or b""
    word_counts = Counter(text.lower().split())
    lines = text.split(b"\n")
    n_words = max(word_counts.total(), 1)
    buckets = (
        np.fromiter(map(zlib.crc32, word_counts), np.int64, len(word_counts))
        % WORD_FEATURES
    )
    word_freqs = (
        np.bincount(buckets, list(word_counts.values()), WORD_FEATURES) / n_words
    )
    byte_counts = np.bincount(
        np.minimum(np.frombuffer(text, np.uint8), BYTE_FEATURES - 1),
        minlength=BYTE_FEATURES,
    )
    text_stats = [
        math.log(n_words) / 10,
        1 / math.sqrt(n_words),
        len(word_counts) / n_words,
        max(word_counts.values(), default=1) / n_words,
        math.log1p(len(text) / n_words) / 3,
        math.log1p(n_words / len(lines)) / 10,
        len(set(lines)) / len(lines),
    ]
    features = np.concatenate(
        [np.sqrt(byte_counts / max(len(text), 1)), np.sqrt(word_freqs) / 2, text_stats]
    )
    return (10 * features).astype(np.float16).tobytes()


def _metadata_features() -> Column:
    """Return the one-hot feature indices for a page's size, language and source."""
    size = least(
        floor(2 * log2(greatest("n_chars", lit(0)) + 1.0)), lit(SIZE_SLOTS - 1)
    ).cast("int")
    language = SIZE_SLOTS + pmod(F.hash("lang"), lit(LANGUAGE_SLOTS))
    return array(
        size,
        language,
        SIZE_SLOTS + LANGUAGE_SLOTS + pmod(F.hash("source"), lit(SOURCE_SLOTS)),
    )


def _build_design_matrix(view: str, features: pa.Array) -> np.ndarray:
    """Convert a view's features to a matrix with a trailing intercept column."""
    if view == "content":
        matrix = (
            flatten_bytes(features)[0].view(np.float16).reshape(-1, CONTENT_FEATURES)
        )
    else:
        matrix = np.zeros(
            (len(features), SIZE_SLOTS + LANGUAGE_SLOTS + SOURCE_SLOTS), bool
        )
        np.put_along_axis(
            matrix, features.flatten().to_numpy().reshape(-1, 3), True, axis=1
        )
    return np.column_stack([matrix, np.ones(len(matrix))])


class QualityModel:
    """One Platt-calibrated logistic regression per view, plus the weights that blend their log-odds."""

    def __init__(self, train_sets: dict[str, pa.Table], calibration: pa.Table):
        labels = calibration["label"].to_numpy()
        self._weights, view_logits = {}, []
        for view in VIEWS:
            x_train = _build_design_matrix(
                view, train_sets[view][view].combine_chunks()
            )
            weights = fit_logistic(
                x_train,
                train_sets[view]["label"].to_numpy(),
                np.zeros(x_train.shape[1]),
            )
            x_calib = _build_design_matrix(view, calibration[view].combine_chunks())
            slope, bias = fit_logistic(
                np.column_stack([x_calib @ weights, x_calib[:, -1]]),
                labels,
                np.array([1, 0]),
            )
            self._weights[view] = np.append(
                slope * weights[:-1], slope * weights[-1] + bias
            )
            view_logits.append(x_calib @ self._weights[view])
        # If the views were independent, their log-odds would sum, minus the prior log-odds that both include.
        prior_logit = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        x_blend = np.column_stack([*view_logits, np.ones(len(labels))])
        self._blend = fit_logistic(x_blend, labels, np.array([1, 1, -prior_logit]))

    def chances(self) -> Column:
        """Return a struct of good-quality probabilities: ``content``, ``metadata`` and their blend, ``both``."""

        @arrow_udf("struct<content double, metadata double, both double>")
        def predict_proba(content: pa.Array, metadata: pa.Array) -> pa.Array:
            logits = [
                _build_design_matrix(view, values) @ self._weights[view]
                for view, values in zip(VIEWS, (content, metadata))
            ]
            logits.append(
                np.column_stack([*logits, np.ones(len(content))]) @ self._blend
            )
            return pa.StructArray.from_arrays(
                [sigmoid(values) for values in logits], [*VIEWS, "both"]
            )

        return predict_proba(*VIEWS)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTraining = DEFAULT_TRAINING
) -> DataFrame:
    """Return each document's good-quality probability (``score``), per-view scores and ``keep`` (score >= 0.5).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values are treated as unlabelled. Null text is scored as
    empty, and null metadata as its own category. Rows with a null id are scored but never labelled. Labelled rows are
    deduplicated by id for training. With no labels, every score is 0.5.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(content_features, texts.cast("binary").to_pylist()), pa.binary()
        )

    features = docs.select(
        "doc_id",
        featurize("text").alias("content"),
        _metadata_features().alias("metadata"),
    )
    with Workspace(docs.sparkSession, "quality") as workspace:
        features = workspace.save(
            features.join(
                label_sample(labels, "quality", config.max_labelled), "doc_id", "left"
            )
        )
        model = co_train(features, config)
        probs = col("chances")
        scores = features.withColumn("chances", model.chances()).select(
            "doc_id",
            probs["both"].alias("score"),
            (probs["both"] >= 0.5).alias("keep"),
            *(probs[view].alias(f"{view}_score") for view in VIEWS),
        )
        return cut_lineage(scores)


def co_train(features: DataFrame, config: CoTraining) -> QualityModel:
    """Fit both views on the rows with a ``label``, then refit after each round of pseudo-labelling."""
    labelled = features.where(col("label").isNotNull()).groupBy("doc_id")
    examples = labelled.agg(F.min(struct(*VIEWS, "label")).alias("example")).select(
        "doc_id", "example.*"
    )
    examples = examples.toArrow().sort_by("doc_id").drop_columns("doc_id")
    is_calibration = (
        np.arange(len(examples)) % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
    )
    calibration = examples.filter(is_calibration)
    train_sets = dict.fromkeys(VIEWS, examples.filter(~is_calibration))
    model = QualityModel(train_sets, calibration)

    unlabelled = features.where(col("label").isNull()).withColumn(
        "draw", xxhash64("doc_id", "content")
    )
    # Cap the pseudo-labels so they don't dominate a small labelled set.
    quota = min(config.per_exchange, len(examples) // CALIBRATION_EVERY) // 2
    for round_index in range(config.exchanges if quota else 0):
        pseudo_labels = _sample_pseudo_labels(
            unlabelled, model, config.confidence, quota, round_index
        )
        log.info(
            "exchange %d passed on %d pseudo-labels",
            round_index + 1,
            len(pseudo_labels),
        )
        if not len(pseudo_labels):
            break
        for view in VIEWS:
            new_rows = pseudo_labels.filter(
                pseudo_labels["teacher"].to_numpy() != view
            ).select(examples.column_names)
            train_sets[view] = pa.concat_tables(
                [train_sets[view], new_rows.cast(examples.schema)]
            )
        unlabelled = unlabelled.where(
            f"draw NOT IN ({', '.join(map(str, pseudo_labels['draw'].to_pylist()))})"
        )
        model = QualityModel(train_sets, calibration)
    return model


def _sample_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, confidence: float, quota: int, seed: int
) -> pa.Table:
    """Uniformly sample about ``quota`` high-confidence predictions for each (view, label) stratum."""
    probs_by_view = create_map(
        *(part for view in VIEWS for part in (lit(view), col("chances")[view]))
    )
    preds = unlabelled.withColumn("chances", model.chances())
    preds = preds.select(
        "draw", *VIEWS, explode(probs_by_view).alias("teacher", "chance")
    )
    preds = preds.where(greatest("chance", 1 - col("chance")) >= confidence)
    preds = preds.withColumn("label", F.round("chance").cast("int"))
    group_size = lit(1)
    for teacher, label, count in preds.groupBy("teacher", "label").count().collect():
        group_size = when(
            (col("teacher") == teacher) & (col("label") == label), count
        ).otherwise(group_size)
    sampled = preds.withColumn(
        "turn", pmod(xxhash64("draw", lit(seed)), group_size)
    ).where(col("turn") < quota)
    return (
        sampled.orderBy("turn", "draw", "teacher")
        .limit(2 * len(VIEWS) * quota)
        .toArrow()
    )
