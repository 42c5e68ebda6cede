"""Topic assignment for an unlabelled corpus, using spherical k-means over all documents.

Each text's TF-IDF weights are reduced to a low-dimensional unit vector by signed feature hashing,
and the vectors are clustered by cosine similarity (Dhillon and Modha, 2001). Each language is
clustered separately; otherwise the clusters would just separate the languages. Topics are numbered
by descending size, so topic 0 is the largest in each language.

Vectors and centroids are quantized to integers, so results do not depend on summation order. Words
and languages are hashed into fixed numbers of buckets, which bounds the size of collected and
broadcast data regardless of corpus size. Languages in the same bucket share centroids.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.frames import map_shards, sanitize_text, shard_slices
from trendmill.llm.words import (
    ALPHANUMERIC,
    split_words,
    stable_hashes,
    text_bytes,
    word_frequencies,
)

_WORD_BUCKETS = 1 << 18
_LANGUAGE_BUCKETS = 512
_DIMENSIONS = 256

# Vectors and centroids are scaled to this L2 norm before rounding, so each component fits in int8.
_VECTOR_NORM = 127

# Each language's initial centroids are the best of several runs on a sample of this many vectors.
_INIT_SAMPLE_SIZE = 256
_INIT_ATTEMPTS = 8
_INIT_ITERATIONS = 5

Centroids = dict[int, np.ndarray]


def build_tfidf_vectors(docs: DataFrame) -> Column:
    """Build a TF-IDF vector column from the full `text`, after one pass over `docs` to compute IDF.

    The vector is null if none of the text's words occurs in at least two rows, which includes null
    and empty texts.
    """
    idf_broadcast = docs.sparkSession.sparkContext.broadcast(_compute_idf(docs))

    def vectorize_shard(texts: pa.Array) -> pa.Array:
        vectors = _vectorize_texts(texts, idf_broadcast.value).astype(np.int8)
        return pa.array(
            [row.tobytes() for row in vectors], pa.binary(), mask=~vectors.any(axis=1)
        )

    return map_shards(vectorize_shard, "binary", "text")


def with_topics(
    docs: DataFrame, vector_col: str, topics: int = 8, passes: int = 4
) -> DataFrame:
    """Set `topic` by clustering a `build_tfidf_vectors` column. Persist it, as every pass reads it.

    Each `lang`, including null, gets up to `topics` topics, or fewer if it has few distinct texts.
    Without a `lang` column, the corpus is treated as one language. Rows are not deduplicated. Ties
    between centroids go to the larger topic. A null vector produces a null topic.
    """
    if topics < 1 or passes < 1:
        raise ValueError("topics and passes must be positive")
    vectors_df = docs.select(
        _language_bucket(docs), F.col(vector_col).alias("vector")
    ).dropna()
    centres = _init_centroids(vectors_df, topics)
    for _ in range(passes):
        centres = _update_centroids(vectors_df, centres)

    @F.arrow_udf("long")
    def assign_topics(packed_vectors: pa.Array, languages: pa.Array) -> pa.Array:
        is_valid = packed_vectors.is_valid().to_numpy(zero_copy_only=False)
        vectors = _unpack_vectors(packed_vectors.drop_null())
        valid_idx = np.flatnonzero(is_valid)
        topic_ids = np.zeros(len(packed_vectors), np.int64)
        for language, row_idx in _group_indices_by_value(languages.take(valid_idx)):
            topic_ids[valid_idx[row_idx]] = (
                vectors[row_idx] @ centres[language].T
            ).argmax(axis=1)
        return pa.array(topic_ids, mask=~is_valid)

    return docs.withColumn("topic", assign_topics(vector_col, _language_bucket(docs)))


def _language_bucket(docs: DataFrame) -> Column:
    language = F.col("lang") if "lang" in map(str.lower, docs.columns) else F.lit(None)
    return F.pmod(F.xxhash64(language.cast("string")), F.lit(_LANGUAGE_BUCKETS)).alias(
        "language"
    )


def _group_indices_by_value(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    values = column.to_numpy()
    return (
        (value, np.flatnonzero(values == value)) for value in np.unique(values).tolist()
    )


def _count_hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word hash and count of each distinct (text, word) pair."""
    words = split_words(texts, ALPHANUMERIC)
    text_idx, word_ids, counts = word_frequencies(words)
    return (
        text_idx,
        (stable_hashes(words.vocabulary) >> 1).astype(np.int64)[word_ids],
        counts,
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the inverse document frequency of each word bucket.

    A word that occurs in only one text says nothing about similarity, so it gets zero weight.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra element after the buckets holds the total document count.
        counts = np.zeros(_WORD_BUCKETS + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for shard in shard_slices(batch["text"]):
                _, hashes, _ = _count_hashed_words(batch["text"][shard])
                counts[:-1] += np.bincount(
                    hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    texts = docs.select(sanitize_text("text").alias("text"))
    partition_counts = texts.mapInArrow(
        count_doc_frequencies, "bucket long, texts long"
    )
    totals = (
        partition_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(_WORD_BUCKETS + 1)
    counts[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return np.log((counts[-1] + 1) / counts[:-1].clip(1, max(counts[-1], 1))) * (
        counts[:-1] > 1
    )


def _vectorize_texts(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    text_idx, hashes, counts = _count_hashed_words(texts)
    high_bits, buckets = np.divmod(hashes, _WORD_BUCKETS)
    weights = (1 + np.log(counts)) * idf[buckets] * (high_bits % 2 * 2 - 1)
    flat_idx = text_idx * _DIMENSIONS + high_bits // 2 % _DIMENSIONS
    return _quantize_vectors(
        np.bincount(flat_idx, weights, len(texts) * _DIMENSIONS).reshape(
            -1, _DIMENSIONS
        )
    )


def _quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(vectors * (_VECTOR_NORM / np.where(norms > 0, norms, 1)))


def _unpack_vectors(vectors: pa.Array) -> np.ndarray:
    return text_bytes(vectors)[0].view(np.int8).reshape(-1, _DIMENSIONS).astype(float)


def _sum_by_cluster(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centroid: the sum of the vectors nearest to it, then their count."""
    membership = np.eye(len(centres))[(vectors @ centres.T).argmax(axis=1)].T
    return np.column_stack([membership @ vectors, membership.sum(axis=1)]).astype(
        np.int64
    )


def _compute_centroids(sums: np.ndarray) -> np.ndarray:
    """Return the centroids of non-empty clusters, ordered by descending cluster size."""
    sorted_sums = sums[np.argsort(-sums[:, -1], kind="stable")]
    return _quantize_vectors(sorted_sums[sorted_sums[:, -1] > 0, :-1])


def _init_centroids(vectors_df: DataFrame, topics: int) -> Centroids:
    vector_hash = F.xxhash64("vector")
    sample = (
        vectors_df.groupBy(
            "language", F.pmod(vector_hash, F.lit(_INIT_SAMPLE_SIZE)).alias("slot")
        )
        .agg(F.min_by("vector", vector_hash).alias("vector"))
        .toArrow()
        .sort_by("slot")
    )
    return {
        language: _fit_kmeans_plus_plus(
            _unpack_vectors(sample["vector"].take(row_idx).combine_chunks()), topics
        )
        for language, row_idx in _group_indices_by_value(sample["language"])
    }


def _fit_kmeans_plus_plus(vectors: np.ndarray, topics: int) -> np.ndarray:
    """Return the best centroids from several k-means++ runs (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)

    def fit_once() -> np.ndarray:
        centres = [rng.choice(vectors)]
        distances = np.full(len(vectors), np.inf)
        while len(centres) < min(topics, len(vectors)):
            distances = np.minimum(
                distances, ((vectors - centres[-1]) ** 2).sum(axis=1)
            )
            centres.append(rng.choice(vectors, p=distances / distances.sum()))
        for _ in range(_INIT_ITERATIONS):
            centres = _compute_centroids(_sum_by_cluster(vectors, np.array(centres)))
        return centres

    candidates = (fit_once() for _ in range(_INIT_ATTEMPTS))
    return max(candidates, key=lambda centres: (vectors @ centres.T).max(axis=1).sum())


def _update_centroids(vectors_df: DataFrame, centres: Centroids) -> Centroids:
    """Run one k-means iteration over all vectors, shuffling only the per-partition sums."""
    totals = (
        vectors_df.mapInArrow(
            partial(_compute_partition_sums, centres), "language long, sums array<long>"
        )
        .select("language", F.posexplode("sums").alias("place", "sum"))
        .groupBy("language", "place")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("place")
    )
    sums = totals["sum"].to_numpy()
    return {
        language: _compute_centroids(sums[row_idx].reshape(-1, _DIMENSIONS + 1))
        for language, row_idx in _group_indices_by_value(totals["language"])
    }


def _compute_partition_sums(
    centres: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        vectors = _unpack_vectors(batch["vector"])
        for language, row_idx in _group_indices_by_value(batch["language"]):
            sums[language] = sums.get(language, 0) + _sum_by_cluster(
                vectors[row_idx], centres[language]
            )
    for language, cluster_sums in sums.items():
        yield pa.record_batch({"language": [language], "sums": [cluster_sums.ravel()]})
