"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed 1- to 4-grams of the lowercased text, TF-IDF weighted and L2-normalised.
Weights are learned with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most
of them exactly 0. Probabilities are calibrated by temperature scaling on a held-out set of
labelled texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import find_runs
from tallyloom.llm.averaging import train_round
from tallyloom.llm.documents import store
from tallyloom.llm.texts import slice_batches, struct_array, make_text_udf

UNDETERMINED = "und"
LONGEST_NGRAM = 4
FEATURE_BITS = 18
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_TEMPERATURES = np.geomspace(0.02, 20, 121)
_EXCERPT_WORDS = 6
_PREDICTION = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``examples_per_language`` caps the expected sample size for each language.

    One in ``calibration_one_in`` sampled texts is held out to fit the temperature. Document frequencies
    are always computed over all labelled texts. ``alpha`` and ``beta`` set FTRL's learning rates.
    """

    examples_per_language: int = 5000
    calibration_one_in: int = 5
    epochs: int = 3
    shard_examples: int = 1000
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier. ``weights`` has one row per feature in ``active``; all other weights are 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add a ``language`` struct with the most likely ``lang`` of the whole text and its probability ``score``.

        Only ``text`` is used. Null texts and texts without letters get ``und`` with score 0, as do all
        texts if the model had no training data. Ties are broken alphabetically by language.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def predict(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_model.value)
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
            )
            if model.languages and len(valid_rows):
                probs = np.exp(
                    _log_softmax(
                        model.logits(texts.take(valid_rows).to_pylist())
                        / model.temperature
                    )
                )
                langs[valid_rows], scores[valid_rows] = np.array(
                    model.languages, object
                )[probs.argmax(1)], probs.max(1)
            return struct_array(_PREDICTION, langs, scores)

        return docs.withColumn("language", make_text_udf(predict, _PREDICTION)("text"))

    def logits(self, texts: list[str]) -> np.ndarray:
        """Return one row of logits per text, before temperature scaling."""
        rows = np.zeros(len(self.idf), np.int32)
        rows[self.active] = np.arange(1, len(self.active) + 1)
        weights = np.pad(self.weights, ((1, 0), (0, 0)))
        vectors = (_tf_idf(text, self.idf) for text in texts)
        return np.array(
            [
                values @ weights.take(rows.take(features), axis=0)
                for features, values in vectors
            ],
            float,
        )


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a language classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows all count towards document frequencies but are deduplicated for training. Examples are
    sampled by a hash of the text, so the model is independent of ids and of the input partitioning.
    """
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), "text")
    labelled = labelled.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(lang_counts))
    idf = np.float32(
        1
        + np.log(
            (1 + sum(lang_counts.values())) / (1 + _document_frequencies(labelled))
        )
    )
    if not languages:
        return LanguageModel(
            languages, idf, np.empty(0, np.int64), np.empty((0, 0), np.float32)
        )

    label = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int")
    n_texts = F.lit([lang_counts[language] for language in languages])[label]
    sampled = labelled.where(
        F.pmod(F.xxhash64("text"), n_texts) < settings.examples_per_language
    )
    # A language with very few texts needs them all for training.
    held_out = (F.pmod(F.hash("text"), settings.calibration_one_in) == 0) & (
        n_texts > 2 * settings.calibration_one_in
    )
    examples = store(
        sampled.select(
            "text", label.alias("label"), held_out.alias("calibrates")
        ).distinct(),
        "examples",
    )

    weights = _fit_weights(
        examples.where("NOT calibrates"), idf, len(languages), settings
    )
    active = np.flatnonzero(weights.any(axis=1))
    model = LanguageModel(languages, idf, active, weights[active])
    return replace(
        model, temperature=_fit_temperature(examples.where("calibrates"), model)
    )


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-gram features of a text and their counts."""
    code_points = np.frombuffer(
        f" {text.lower()} ".replace("\n", " ").encode("utf-32-le"), np.uint32
    )
    hashes = []
    state = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        state = (state[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
        hashes.append(state)
    features = np.concatenate(hashes) >> (32 - FEATURE_BITS)
    features.sort()
    starts, counts = find_runs(features)
    return features.take(starts).astype(np.int64), counts


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / math.sqrt(values @ values)


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in slice_batches(batches, "text"):
            for text in batch["text"].to_pylist():
                counts[_ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    return np.bincount(
        features.to_numpy(), doc_counts.to_numpy(), minlength=1 << FEATURE_BITS
    )


def _with_excerpts(batch: pa.RecordBatch, seed: int) -> tuple[list[str], np.ndarray]:
    """Return texts and labels, adding a short excerpt after each text so the model also learns short inputs."""
    texts = []
    for text in batch["text"].to_pylist():
        words = text.split()
        start, length = divmod(
            xxhash.xxh3_64_intdigest(text, seed) % (len(words) * _EXCERPT_WORDS),
            _EXCERPT_WORDS,
        )
        texts += [text, " ".join(words[start : start + length + 1])]
    return texts, batch["label"].to_numpy().repeat(2)


def _fit_weights(
    examples: DataFrame, idf: np.ndarray, n_languages: int, settings: LanguageSettings
) -> np.ndarray:
    def solve_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Minimise the regularised, linearised cumulative loss, given FTRL's ``z`` and ``n`` accumulators."""
        thresholded_z = z - np.clip(z, -settings.l1, settings.l1)
        return -thresholded_z / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    def run_epoch(epoch: int, state: np.ndarray) -> np.ndarray:
        def train_shard(
            local_state: np.ndarray, batches: Iterator[pa.RecordBatch]
        ) -> None:
            all_z, all_n = local_state
            for batch in slice_batches(batches, "text"):
                for text, label in zip(*_with_excerpts(batch, epoch)):
                    features, values = _tf_idf(text, idf)
                    z, n = local_state.take(features, axis=1)
                    sqrt_n = np.sqrt(n)
                    weights = solve_weights(z, sqrt_n)
                    logit_grads = np.exp(_log_softmax(values @ weights))
                    logit_grads[label] -= 1
                    gradient = np.outer(values, logit_grads)
                    all_n[features] = n = n + gradient * gradient
                    all_z[features] = (
                        z + gradient - (np.sqrt(n) - sqrt_n) / settings.alpha * weights
                    )

        return train_round(
            examples,
            F.xxhash64(F.lit(epoch), "text", "label"),
            n_shards,
            state,
            train_shard,
        )

    n_shards = max(math.ceil(examples.count() / settings.shard_examples), 1)
    state = np.zeros((2, len(idf), n_languages), np.float32)
    for epoch in range(settings.epochs):
        state = run_epoch(epoch, state)
    return solve_weights(state[0], np.sqrt(state[1]))


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss. As in Platt scaling, targets are smoothed by one pseudo-error."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(vars(model))

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts, labels = _with_excerpts(batch, 0)
            logits = LanguageModel(**broadcast_model.value).logits(texts)
            rows = []
            for temp in _TEMPERATURES:
                nll = -_log_softmax(logits / temp)
                label_nll = nll[np.arange(len(labels)), labels].sum()
                rows.append(
                    {
                        "temperature": temp,
                        "n": len(labels),
                        "right": label_nll,
                        "wrong": nll.sum() - label_nll,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows)

    def smoothed_loss(row: tuple[float, int, float, float]) -> float:
        _, count, label_nll, other_nll = row
        return (count + 1) * label_nll + other_nll / max(len(model.languages) - 1, 1)

    partial_losses = examples.mapInArrow(
        compute_losses, "temperature double, n long, right double, wrong double"
    )
    rows = sorted(
        partial_losses.groupBy("temperature").sum("n", "right", "wrong").collect()
    )
    return min(rows, key=smoothed_loss)[0] if rows else 1.0


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
