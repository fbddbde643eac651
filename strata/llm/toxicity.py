"""Toxic documents, scored by a sparse linear model over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import PUNCTUATION, Words, mixed, slices, words_of

SLOT_BITS = 20
EXAMPLES = 12_000
EPOCHS = 5
# FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 1.0
_PAIR, _SKIP = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the slot of every word, word pair and pair with one word between.
    Slot 0 is the intercept's."""
    owner, slots, texts = words.owner(), [words.hash], [words.owner()]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        same = owner[:-gap] == owner[gap:]
        slots.append((words.hash[:-gap] * factor + words.hash[gap:])[same])
        texts.append(owner[:-gap][same])
    slot = mixed(np.concatenate(slots)) >> np.uint64(64 - SLOT_BITS)
    return np.concatenate(texts), np.maximum(slot.astype(np.int64), 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, slot = _slots(words_of(batch.column("text"), PUNCTUATION, fold_case=True))
        pairs = np.unique(text << SLOT_BITS | slot)
        bounds = np.searchsorted(pairs, np.arange(len(batch) + 1) << SLOT_BITS)
        slots = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs & ((1 << SLOT_BITS) - 1), pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], slots], [*batch.schema.names[:-1], "slots"])


def fit_ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights by slot.  Each has its own learning rate, which falls with the
    gradients it has seen, and stays zero until they outweigh the L1 penalty."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    penalty = np.full(1 << SLOT_BITS, L1)
    penalty[0] = 0  # the intercept holds how rare toxic texts are

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        rate = (BETA + np.sqrt(n[slots])) / ALPHA + L2
        return -np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - penalty[slots], 0) / rate

    for _ in range(epochs):
        for slots, label in examples:
            seen, w = n[slots], weights(slots)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[slots] += error - (np.sqrt(seen + error * error) - np.sqrt(seen)) / ALPHA * w
            n[slots] = seen + error * error
    return weights(slice(None))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, texts, times = [], [], np.zeros(1 << SLOT_BITS, np.int32)
    for batch in batches:
        labels += batch.column("label").to_pylist()
        for slots in batch.column("slots"):
            texts.append(slots.values.to_numpy().copy())  # a view would keep the whole batch
            times[texts[-1]] += 1
    # An example moves a slot by one at most in each epoch, so rarer ones can't outweigh the penalty.
    often = times * EPOCHS > L1
    for i, slots in enumerate(texts):
        texts[i] = np.append(np.int32(0), slots[often[slots]])
    weights = fit_ftrl(list(zip(texts, labels)))
    slots = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights[slots])], ["slot", "weight"])


def trained_weights(docs: DataFrame, labels: DataFrame, usable, most: int = EXAMPLES, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a model fitted on at most ``most`` labelled documents.

    The examples are those of the lowest hashes of their ids among the labels
    for which ``usable`` holds, so they don't depend on the order of rows.  The
    bound lets one task fit them, and the model go to every task.  Without
    examples no text is toxic.
    """
    label = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
    label = label.groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("label"))
    label = label.withColumn("order", F.xxhash64("id"))
    chosen = label.orderBy("order", "id").limit(most)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = (texts.join(F.broadcast(chosen), "id").select("id", "order", "label", "text")
                .mapInArrow(_features, "id long, order long, label int, slots array<int>").dropDuplicates(["id"]))
    model = examples.coalesce(1).sortWithinPartitions("order", "id").mapInArrow(_fit, "slot long, weight double").toPandas()
    if model.empty:
        return np.array([0]), np.array([-np.inf])
    return model["slot"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def toxicity_score(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """The probability that ``text`` is toxic.  NULL and empty texts get that of the intercept alone."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << SLOT_BITS)
        weights[model[0]] = model[1]
        for whole in texts:
            totals = [np.empty(0)]
            for part in slices([pa.RecordBatch.from_arrays([whole], ["text"])], "text"):
                owner, slot = _slots(words_of(part.column("text"), PUNCTUATION, fold_case=True))
                counted = np.flatnonzero(weights[slot])
                pairs = np.unique(owner[counted] << SLOT_BITS | slot[counted])
                totals.append(np.bincount(pairs >> SLOT_BITS, weights[pairs & ((1 << SLOT_BITS) - 1)], len(part)) + weights[0])
            yield pa.array(1 / (1 + np.exp(-np.concatenate(totals))))

    return score(text)


def without_toxic(docs: DataFrame, labels: DataFrame, most_score: float = 0.5, text_column: str = "text", **options) -> DataFrame:
    """``docs`` whose texts score below ``most_score``, by a model fitted on ``labels``."""
    model = trained_weights(docs, labels, F.lit(True), text_column=text_column, **options)
    return docs.where(toxicity_score(docs[text_column], model) < most_score)
