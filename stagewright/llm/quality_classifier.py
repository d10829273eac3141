"""Score document quality with a small calibrated MLP over pooled random-indexing vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import StructType

from stagewright.llm.batches import broadcast_model, slices
from stagewright.llm.corpus import text_or_empty
from stagewright.llm.network import MLPClassifier, fit_mlp
from stagewright.llm.word_vectors import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model. Its size depends only on its parameters: about 6 MB by default."""

    vectors: WordVectors
    network: MLPClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1 given its full text.

        Null and empty texts are scored as texts without words. Identical texts get the same score.
        """
        model_broadcast = broadcast_model(docs.sparkSession, self)

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = model_broadcast.value
            for batch in slices(batches):
                scores = model.network.probabilities(model.vectors.pool(batch["text"]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores.round(9)}
                )

        texts = docs.select("doc_id", text_or_empty())
        schema = StructType([texts.schema["doc_id"]]).add("score", "double")
        return texts.mapInArrow(score_texts, schema)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityClassifier:
    """Train word vectors on all `docs` and the MLP on `labels` (`doc_id`, `label`).

    The MLP is fitted in the calling process on the pooled vectors of a seeded sample of at most
    `max_training_rows` labelled documents. Labels other than 0 and 1, and labels with null or
    unknown ids, are ignored. Conflicting labels resolve to the minimum. Unless both classes are
    present, the model predicts a constant score, which is 0.5 if there are no labels.
    """
    vectors = learn_word_vectors(docs)
    vectors_broadcast = broadcast_model(docs.sparkSession, vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features = pa.array(list(vectors_broadcast.value.pool(batch["text"])))
            yield batch.drop_columns("text").append_column("features", features)

    sampling_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sampling_key)
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64(sampling_key, "text").alias("draw"), "label", "text")
        .mapInArrow(extract_features, "draw long, label double, features array<float>")
        .distinct()
        .orderBy("draw")
        .limit(max_training_rows)
        .toArrow()
    )
    vectors_broadcast.unpersist()
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, vectors.pooled_size)
    return QualityClassifier(
        vectors, fit_mlp(features, examples["label"].to_numpy(), hidden_units, seed)
    )
