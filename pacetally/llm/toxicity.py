"""Score documents for toxicity, after reversing obfuscation intended to evade abuse filters.

Scores are based on *cues*: whole words or word prefixes (stems), so that unseen inflections also match. Cues are
learned from labels; there is no built-in word list. Each cue adds its log lift in toxic text and each word subtracts a
small penalty, so the sum over a passage is a log-likelihood ratio. A document is scored by its highest-scoring
passage, so long texts neither dilute abuse nor accumulate evidence from isolated cues.
"""

import re
from dataclasses import dataclass, field, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    substring,
    when,
    xxhash64,
)

from pacetally.llm.corpus import label_sample
from pacetally.llm.deobfuscation import (
    NGRAM_ORDER,
    Deobfuscator,
    EncodedChunks,
    word_cuts,
)
from pacetally.llm.logistic import fit_logistic, sigmoid
from pacetally.llm.minhash import MinHashScheme
from pacetally.llm.workers import ChunkedTexts, BoundedCache, prepare_workers
from pacetally.sources.scratch import Workspace

MAX_LABELLED = 30_000
MAX_CUES = 2000
DEDUP_MIN_HASHES = 4
STEM_LENGTHS = range(4, 10)
WORD_END = "."
MIN_LIFT = 3.0
THRESHOLD = 0.5
# A cue's gain is the number of toxic examples it newly covers, minus a penalty for each occurrence in a clean one.
MIN_GAIN, CLEAN_USE_PRICE = 0.5, 0.02
# The evidence, in nats, that reduces the uncovered fraction of a toxic example to 1/e.
EXPLAINING_NATS = 8.0
# Prior calibration coefficients: the intercept, and the slopes on log evidence and log length.
PRIOR_CURVE = (-4.0, 3.0, -0.3)
# Evidence is summed in fixed point, so that a score doesn't depend on the other texts in its batch.
_UNITS_PER_NAT = 2**24
_FIND_WORDS = re.compile(r"[^\W\d_]+").findall


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with evidence in nats (``cues``), per-word penalty (``drift``) and calibration ``curve``."""

    deobfuscator: Deobfuscator
    cues: dict[str, float] = field(default_factory=dict)
    drift: float = 0.0
    curve: tuple[float, ...] = PRIOR_CURVE

    def restored(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the deobfuscated text. Null becomes an empty string."""
        return self._column(spark, "restore_texts", "string", text)

    def words(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the distinct lowercase words of the deobfuscated text."""
        return array_distinct(
            regexp_extract_all(lower(self.restored(spark, text)), lit(r"\p{L}+"), 0)
        )

    def features(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the feature vector that the ``curve`` coefficients apply to."""
        return self._column(spark, "list_features", "array<double>", text)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null or empty text scores the same as text with no cues."""
        return self._column(spark, "score_texts", "double", text)

    def restore_texts(self, texts: pa.Array) -> pa.Array:
        chunks = ChunkedTexts(texts, word_cuts)
        restored = list(chunks.distinct)
        for i in np.flatnonzero(self.deobfuscator.suspects(EncodedChunks(restored))):
            restored[i] = self.deobfuscator.restore(restored[i])
        return chunks.joined(list(map(str.encode, restored))).cast("string")

    def list_features(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._features(texts).tolist(), pa.list_(pa.float64()))

    def score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid((self._features(texts) * self.curve).sum(axis=1)))

    def __reduce__(self) -> tuple:
        return ToxicityModel, tuple(
            getattr(self, model_field.name) for model_field in fields(self)
        )

    def _column(
        self,
        spark: SparkSession,
        method_name: str,
        return_type: str,
        text: Column | str,
    ) -> Column:
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf(return_type)
        def apply(texts: pa.Array) -> pa.Array:
            return getattr(broadcast_model.value, method_name)(texts)

        return apply(text)

    def _features(self, texts: pa.Array) -> np.ndarray:
        """Build features, including length where evidence is positive, since longer texts have more chance matches."""
        chunks = ChunkedTexts(texts, word_cuts)
        peaks = chunks.peaks(self._evidence(chunks.distinct)) / _UNITS_PER_NAT
        return np.column_stack(
            [
                np.ones(len(peaks)),
                np.log1p(peaks),
                np.log1p(chunks.lengths()) * (peaks > 0),
            ]
        )

    def _evidence(self, chunks: list[str]) -> np.ndarray:
        """Return fixed-point evidence per chunk. Without suspected obfuscation or a cue prefix, only drift applies."""
        encoded = EncodedChunks(chunks)
        prefixes = EncodedChunks([cue[:NGRAM_ORDER] for cue in self.cues])
        has_cue_prefix = encoded.having(
            np.isin(
                encoded.grams, prefixes.grams[prefixes.starts + prefixes.lengths - 2]
            )
        )
        evidence = -round(_UNITS_PER_NAT * self.drift) * encoded.having(
            encoded.symbols > 0
        )
        candidate_indices = np.flatnonzero(
            has_cue_prefix | self.deobfuscator.suspects(encoded)
        )
        evidence[candidate_indices] = self._decoded_evidence.of_all(
            chunks[i] for i in candidate_indices
        )
        return evidence

    @cached_property
    def _decoded_evidence(self) -> BoundedCache:
        def compute_evidence(chunk: str) -> int:
            words = _FIND_WORDS(self.deobfuscator.restore(chunk).lower())
            nats = sum(
                max(self.cues.get(cue, 0) for cue in _extract_cues(word)) - self.drift
                for word in words
            )
            return round(_UNITS_PER_NAT * nats)

        return BoundedCache(compute_evidence)


def _extract_cues(word: str) -> list[str]:
    return [
        word + WORD_END,
        *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
    ]


def _explode_cues() -> Column:
    """Explode the ``word`` column into one row per cue. This is the SQL equivalent of ``_extract_cues``."""
    stems = (
        when(F.length("word") >= length, substring("word", 1, length))
        for length in STEM_LENGTHS
    )
    return explode(array_compact(array(concat("word", lit(WORD_END)), *stems))).alias(
        "cue"
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit the language model on all ``docs``, and the classifier on at most ``max_labelled`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values are treated as unlabelled. Exact and near duplicates
    are removed from the labelled examples. With no toxic examples, the model classifies nothing as toxic.
    """
    spark = docs.sparkSession
    model = ToxicityModel(Deobfuscator.fit(docs))
    with Workspace(spark, "toxicity") as workspace:
        examples = _build_training_examples(
            docs, label_sample(labels, "toxic", max_labelled), workspace
        )
        tokenized = workspace.save(
            examples.select(
                "example", "label", model.words(spark, "text").alias("words")
            )
        )
        word_counts = tokenized.agg(
            F.sum(size("words") * col("label")), F.sum(size("words"))
        ).first()
        num_toxic_words, num_words = (count or 0 for count in word_counts)

        words = tokenized.select("example", "label", explode("words").alias("word"))
        candidates = workspace.save(
            _find_candidate_cues(words, (num_toxic_words + 1) / (num_words + 2))
        )
        matches = (
            words.where("label = 1")
            .select("example", _explode_cues())
            .join(broadcast(candidates), "cue")
        )
        cues, num_matches = _choose_cues(
            matches.groupBy("example", *candidates.columns).count().toArrow()
        )
        model = replace(model, cues=cues, drift=num_matches / (num_toxic_words + 1))

        sample = examples.select(
            "example", "label", model.features(spark, "text").alias("features")
        ).toArrow()
    sample = sample.sort_by("example")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_CURVE))
    )
    coefficients = fit_logistic(
        features, sample["label"].to_numpy(), np.array(PRIOR_CURVE)
    )
    return replace(model, curve=tuple(coefficients.tolist()))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``(example, label, text)``, dropping texts that share a label and a MinHash value with an earlier text.

    Without deduplication, every word in a large cluster of duplicates would become a cue.
    """

    @arrow_udf("array<bigint>")
    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        shingles = map(MinHashScheme().shingles, texts.cast("binary").to_pylist())
        return pa.array(
            [hashes[:DEDUP_MIN_HASHES].view(np.int64).tolist() for hashes in shingles],
            pa.list_(pa.int64()),
        )

    id_columns = {
        "example": xxhash64("text", "label"),
        "row": monotonically_increasing_id(),
    }
    labelled = (
        docs.select("doc_id", "text")
        .join(labels, "doc_id")
        .withColumn("marks", compute_min_hashes("text"))
    )
    labelled = workspace.save(labelled.withColumns(id_columns))
    min_hashes = labelled.select(
        "example", "row", "label", explode_outer("marks").alias("mark")
    )
    row_number = F.row_number().over(
        Window.partitionBy("label", "mark").orderBy("example", "row")
    )
    duplicates = workspace.save(
        min_hashes.withColumn("turn", row_number)
        .where("turn > 1")
        .select("row")
        .distinct()
    )
    return labelled.join(duplicates, "row", "left_anti")


def _find_candidate_cues(words: DataFrame, prior: float) -> DataFrame:
    """Return ``(cue, in_clean, evidence)`` for the ``MAX_CUES`` cues most significantly above the toxic ``prior``."""
    n_toxic = col("in_toxic")
    n_clean = col("in_clean")
    counts = words.groupBy("word").agg(
        F.sum("label").alias("in_toxic"), F.sum(1 - col("label")).alias("in_clean")
    )
    cues = counts.select(_explode_cues(), n_toxic, n_clean).groupBy("cue")
    cues = cues.agg(F.sum(n_toxic).alias("in_toxic"), F.sum(n_clean).alias("in_clean"))

    total = n_toxic + n_clean
    llr = n_toxic * log(n_toxic / (total * prior)) + n_clean * log(
        (n_clean + 1e-9) / (total * (1 - prior))
    )
    lift = (n_toxic - 1) / prior / ((n_clean + 1) / (1 - prior))
    top_cues = cues.where(lift >= MIN_LIFT).orderBy(llr.desc(), "cue").limit(MAX_CUES)
    return top_cues.select("cue", n_clean, log(lift).alias("evidence"))


def _choose_cues(matches: pa.Table) -> tuple[dict[str, float], int]:
    """Greedily select cues by marginal coverage of toxic examples; return them and their total match count.

    Words that only co-occur with selected cues add no coverage. Selecting a cue excludes its prefixes and extensions.
    """
    matches = matches.sort_by([("cue", "descending"), ("example", "ascending")])
    example_ids = np.unique(matches["example"].to_numpy(), return_inverse=True)[1]
    encoded = matches["cue"].combine_chunks().dictionary_encode()
    cues = encoded.dictionary.to_pylist()
    cue_ids = encoded.indices.to_numpy()
    counts = matches["count"].to_numpy()
    starts = np.unique(cue_ids, return_index=True)[1]
    evidence = matches["evidence"].to_numpy()[starts]
    costs = CLEAN_USE_PRICE * matches["in_clean"].to_numpy()[starts]
    coverage = -np.expm1(-counts * evidence[cue_ids] / EXPLAINING_NATS)

    selected = {}
    num_matches = 0
    uncovered = np.ones(example_ids.max(initial=0) + 1)
    while (
        cues
        and (
            gains := np.bincount(cue_ids, coverage * uncovered[example_ids]) - costs
        ).max()
        >= MIN_GAIN
    ):
        best_id = gains.argmax()
        rows = np.flatnonzero(cue_ids == best_id)
        selected[cues[best_id]] = float(evidence[best_id])
        num_matches += int(counts[rows].sum())
        uncovered[example_ids[rows]] *= 1 - coverage[rows]
        costs[
            [
                cue.startswith(cues[best_id]) or cues[best_id].startswith(cue)
                for cue in cues
            ]
        ] = np.inf
    return selected, num_matches


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column to ``docs``, replacing any existing column of that name.

    The score depends only on the full text, so rows with null ids and duplicate rows are preserved.
    """
    return docs.withColumn("score", model.score(docs.sparkSession, "text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, keeping all columns. Requires no shuffle."""
    return docs.where(model.score(docs.sparkSession, "text") < threshold)
