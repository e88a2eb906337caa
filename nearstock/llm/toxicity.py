"""Train a toxicity classifier on a bounded sample of labelled documents, and score texts with a sliding window."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from nearstock.llm.frames import map_texts, text_or_empty
from nearstock.llm.toxicity_model import NetworkConfig, ToxicityModel, fit
from nearstock.operators.reshape import union_by_name
from nearstock.session import written


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limits on the number of distinct training texts and their total size in bytes."""

    texts_per_label: int = 5000
    bytes_per_label: int = 6 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    config: NetworkConfig = NetworkConfig(),
) -> ToxicityModel:
    """Fit the classifier on a uniform sample of the texts whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Texts are deduplicated and count as toxic if any duplicate is
    labelled toxic. If either class has no examples, the model predicts the smoothed toxic rate for every
    text, which is below 0.5 if there are no labels at all.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    labelled = written(
        texts.select("doc_id", "lot", octet_length("text").alias("bytes"))
        .join(
            labels.select("doc_id", "toxic").filter(col("toxic").isin(0, 1)), "doc_id"
        )
        .groupBy("lot", "bytes")
        .agg(F.max("toxic").cast("int").alias("toxic")),
        "labelled-texts",
    )
    label_counts = dict(labelled.groupBy("toxic").count().collect())
    eligible = labelled.filter(col("bytes") <= limit.bytes_per_label)
    strata = [
        eligible.filter(col("toxic") == label)
        .orderBy("lot")
        .limit(limit.texts_per_label)
        for label in (0, 1)
    ]
    sampled_keys = (
        union_by_name(*strata)
        .withColumn(
            "so_far", F.sum("bytes").over(Window.partitionBy("toxic").orderBy("lot"))
        )
        .filter(col("so_far") <= limit.bytes_per_label)
        .select("lot", "toxic")
    )
    sample = (
        texts.join(broadcast(sampled_keys), "lot")
        .select("lot", "toxic", "text")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    clean, toxic = (
        sample["text"].filter(sample["toxic"].to_numpy() == label).combine_chunks()
        for label in (0, 1)
    )
    return fit(
        clean,
        toxic,
        (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 3),
        config,
    )


def _score_batches(
    batches: Iterable[pa.Array], model: ToxicityModel
) -> Iterator[np.ndarray]:
    return map(model.scores, batches)


def toxicity(model: ToxicityModel) -> Column:
    """Return the maximum toxicity score, from 0 to 1, over all windows of ``text``. Null is scored as empty text."""
    return map_texts(col("text"), "double", _score_batches, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column (see :func:`toxicity`), keeping all rows, including duplicates."""
    return docs.withColumn("toxicity", toxicity(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows whose :func:`toxicity` is below ``threshold``, leaving them unchanged."""
    return docs.filter(toxicity(model) < threshold)
