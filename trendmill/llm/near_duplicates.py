"""Near-duplicate detection: Order MinHash finds candidates and banded alignment verifies them.

Texts that share a sketch form a bucket. Any two similar texts in a bucket end up in the same
duplicate class, regardless of bucket size, without materializing candidate pairs:

1. Exact duplicates are collapsed into one text before bucketing.
2. Each candidate is assigned a leader, the most central text across its buckets. Followers are
   partitioned into task-sized blocks, each with a copy of the leader, and each block is clustered
   in one task. This takes linear time and resolves both small groups and huge near-duplicate ones.
3. A bucket is unresolved if it spans multiple blocks and multiple classes. Checking which k-mers
   also occur in other classes prunes most texts, such as those that share only boilerplate.
4. The remaining texts are rebucketed by each k-mer that is rare in their group, which co-locates
   copies with the same edits. Only texts with enough seed coverage from common k-mers alone also
   stay together in one group.
5. Within those groups, texts are compared block by block with the other classes. Only this step can
   be superlinear, when a huge group has very many texts just below the similarity threshold.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.llm.arrays import (
    lengths_to_offsets,
    list_array,
    parent_indices,
    hash64,
    struct_array,
)
from trendmill.llm.frames import (
    join_groups,
    map_shards,
    sanitize_text,
    temp_column_name,
)
from trendmill.llm.order_minhash import (
    SimilarityConfig,
    has_seed_coverage,
    merge_classes,
    compute_order_sketches,
    extract_word_kmers,
)
from trendmill.models.components import connected_components
from trendmill.session import temporary_tables, written

# Target number of texts per block. A text with more than _TEXT_KMERS k-mers counts as several.
BLOCK_TEXTS = 1_024
_TEXT_KMERS = 250
_USUAL_TEXTS = 4

# Followers only need comparing with their leader, so their blocks are capped at about this size.
_FOLLOWER_TEXTS = 128

# Approximate maximum number of texts per pack, a batch whose k-mers are pre-aggregated together.
_PACK_TEXTS = 128


def with_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add `class_id`, the smallest integer `doc_id` in each connected component of similar texts.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one k-mer
    only matches texts with identical words, so null, empty and blank texts form one class. Rows
    with the same id are one document and share a class. Rows with a null id are not compared and
    get a null `class_id`.
    """
    key_col = temp_column_name()
    label_col = temp_column_name()
    duplicates = _find_duplicates(docs, similarity, block_texts).toDF(
        key_col, label_col
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    joined = docs_with_id.join(
        duplicates.hint("shuffle_hash"), F.col("doc_id") == F.col(key_col), "left"
    )
    labelled = joined.withColumn("class_id", F.coalesce(label_col, "doc_id")).drop(
        key_col, label_col
    )
    return labelled.union(
        _docs_without_id(docs).withColumn("class_id", F.lit(None).cast("long"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per class (see `with_duplicate_classes`), plus all rows with a null id.

    The row with the smallest id is kept, with ties broken by ascending text.

    Removing shared lines from a near duplicate leaves little but its edits, so `uncut` can supply
    the documents from before such a step. If a text's lines are a subset of those for the same id
    in `uncut`, the document is also matched on that original text. Other `uncut` rows are ignored.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    texts = docs.select("doc_id", "text")
    if uncut is not None:
        texts = texts.union(
            written(_restore_original_texts(texts, uncut.select("doc_id", "text")))
        )
    duplicates = _find_duplicates(texts, similarity, block_texts).select(
        F.col("doc").alias(key_col)
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    canonical = docs_with_id.join(
        duplicates.hint("shuffle_hash"), F.col("doc_id") == F.col(key_col), "left_anti"
    )
    window = Window.partitionBy("doc_id").orderBy("text")
    deduped = canonical.withColumn(row_number_col, F.row_number().over(window)).filter(
        F.col(row_number_col) == 1
    )
    return deduped.drop(row_number_col).union(_docs_without_id(docs))


def _restore_original_texts(texts: DataFrame, uncut: DataFrame) -> DataFrame:
    """Return the original texts of documents that had lines removed, detected by line hashes."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    current, original = (
        df.select("doc_id", line_hashes).distinct() for df in (texts, uncut)
    )
    joined = current.toDF("doc_id", "now").join(
        original.toDF("doc_id", "before").hint("merge"), "doc_id"
    )
    shortened = joined.filter(
        "size(now) < size(before) AND size(array_except(now, before)) = 0"
    )
    return uncut.join(
        shortened.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )


def _docs_without_id(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNull())


def _find_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return each non-canonical `doc`, with the smallest id in its class as `label`."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    corpus = docs_with_id.select(
        F.col("doc_id").cast("long").alias("doc"), sanitize_text("text").alias("text")
    )
    with temporary_tables(docs.sparkSession):
        classes = connected_components(
            written(_build_duplicate_edges(corpus, similarity, block_texts))
        )
    return classes.selectExpr("member AS doc", "root AS label")


def _build_duplicate_edges(
    corpus: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Build edges from `member` to a smaller `root` that connect all exact and near duplicates."""
    sketches = written(_compute_sketches(corpus, similarity))
    unique_docs = written(
        sketches.groupBy("digest").agg(
            F.min("doc").alias("original"),
            F.count("*").alias("count"),
            F.first("length").alias("length"),
            F.first("buckets").alias("buckets"),
        )
    )
    duplicate_digests = unique_docs.filter("count > 1").select(
        "digest", "original", "count"
    )
    exact_duplicates = join_groups(
        sketches.select("doc", "digest"), duplicate_digests, "digest", "doc"
    )
    exact_edges = exact_duplicates.filter("doc != original").selectExpr(
        "doc AS member", "original AS root"
    )

    candidates = written(_find_candidates(unique_docs, block_texts))
    if candidates.isEmpty():
        return exact_edges
    candidate_ids = candidates.select("doc").hint("shuffle_hash")
    texts = written(corpus.join(candidate_ids, "doc", "left_semi").distinct())
    near_edges = _build_label_merge_edges(candidates, texts, similarity, block_texts)
    return exact_edges.union(
        near_edges.selectExpr("greatest(label, merged)", "least(label, merged)")
    )


def _compute_sketches(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `doc` with its k-mer sequence's `digest` and `length`, and its LSH `buckets`."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        kmers = extract_word_kmers(texts, similarity.kmer_words)
        sketches = compute_order_sketches(
            kmers, similarity.sketches, similarity.sketch_kmers
        )
        sequences = (kmers.plain[kmers.of_text(i)] for i in range(len(texts)))
        return struct_array(
            digest=pa.array(map(xxhash.xxh3_128_digest, sequences), pa.binary()),
            length=np.diff(kmers.bounds),
            buckets=list_array(
                sketches.ravel(), np.arange(len(texts) + 1) * similarity.sketches
            ),
        )

    schema = "digest binary, length long, buckets array<long>"
    sketched = corpus.select(
        "doc", map_shards(sketch_batch, schema, "text").alias("sketch")
    )
    return sketched.select("doc", "sketch.*")


def _explode_buckets(texts: DataFrame) -> DataFrame:
    return texts.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_candidates(unique_docs: DataFrame, block_texts: int) -> DataFrame:
    """Return the documents that share a bucket with another document, with those `buckets`.

    `centrality` is the total size of those buckets. `load` is the fraction of a block a text uses.
    """
    members = _explode_buckets(
        unique_docs.selectExpr("original AS doc", "length", "buckets")
    )
    is_shared = (F.min("doc") != F.max("doc")).alias("is_shared")
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("count"), is_shared)
    shared_buckets = written(bucket_sizes.filter("is_shared").drop("is_shared"))
    return (
        join_groups(members, shared_buckets, "bucket", "doc")
        .groupBy("doc")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
            (F.ceil(F.max("length") / _TEXT_KMERS) / block_texts).alias("load"),
        )
    )


def _build_label_merge_edges(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Build edges from each `label` to its `merged` label that connect all similar texts."""
    followers = written(_assign_leader_blocks(candidates, block_texts))
    leaders = followers.select(F.col("block.leader").alias("doc"), "block")
    assignments = followers.select("doc", "block").union(leaders).distinct()
    edges = _linked(
        assignments.select("*", assignments.doc.alias("label"), "block.leader"),
        texts,
        similarity,
    )

    labels = edges.selectExpr("label AS doc", "merged AS label")
    labelled = followers.join(labels, "doc", "left").withColumn(
        "label", F.coalesce("label", "doc")
    )
    unresolved = written(
        _assign_anchors(_explode_buckets(written(candidates.join(labelled, "doc"))))
    )
    if unresolved.isEmpty():
        return edges
    seeded_docs = written(
        _filter_by_seed_coverage(unresolved, texts, similarity, block_texts)
    )
    if seeded_docs.isEmpty():
        return edges
    assignments = _assign_cross_class_blocks(
        written(_rebucket_by_rare_kmers(seeded_docs, similarity))
    )
    return edges.union(_linked(assignments, texts, similarity))


def _doc_partition_id(parts: Column | str) -> Column:
    """Hash `doc` into one of `parts` partitions."""
    return F.pmod(F.xxhash64("doc"), parts)


def _assign_leader_blocks(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Assign each candidate a `block`: its leader and a partition of that leader's followers."""
    members = _explode_buckets(candidates)
    bucket_leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc")).alias("head"), F.count("*").alias("count")
    )
    followers = written(
        join_groups(
            members.select("bucket", "doc", "load"),
            written(bucket_leaders),
            "bucket",
            "doc",
        )
        .groupBy("doc", "load")
        .agg(F.max("head")["doc"].alias("leader"))
    )
    group_sizes = followers.groupBy("leader").agg(
        F.ceil(F.sum("load") * max(block_texts / _FOLLOWER_TEXTS, 1)).alias("parts"),
        F.count("*").alias("count"),
    )
    block = F.struct("leader", _doc_partition_id("parts").alias("part"))
    joined = join_groups(followers, written(group_sizes), "leader", "doc")
    return joined.select("doc", block.alias("block"))


def _linked(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Align the texts in each `block` and return every changed `label` with its `merged` label.

    `seats` assigns documents to blocks. The label of the block's `leader` takes precedence in a
    merge, so a huge group gets the same label in all its blocks and the edges form shallow stars.
    """

    def merge_block_labels(block: pa.Table) -> pa.Table:
        labels = block["label"].to_numpy()
        leader = block["leader"][0].as_py()
        merged = merge_classes(block["text"].combine_chunks(), labels, similarity)
        merged[np.isin(merged, merged[labels == leader])] = leader
        is_changed = merged != labels
        return pa.table({"label": labels[is_changed], "merged": merged[is_changed]})

    block_rows = seats.join(texts.hint("merge"), "doc").select(
        "block", "leader", "label", "text"
    )
    return written(
        block_rows.groupBy("block").applyInArrow(
            merge_block_labels, "label long, merged long"
        )
    )


def _filter_unresolved_buckets(members: DataFrame, **summaries: Column) -> DataFrame:
    """Keep members of buckets spanning multiple blocks and classes, adding bucket `summaries`."""
    has_multiple = [
        F.min(name) != F.max(name) for name in ("label", "block.leader", "block.part")
    ]
    buckets = members.groupBy("bucket").agg(
        (has_multiple[0] & (has_multiple[1] | has_multiple[2])).alias("is_open"),
        F.count("*").alias("count"),
        *(summary.alias(name) for name, summary in summaries.items()),
    )
    unresolved_buckets = written(buckets.filter("is_open").drop("is_open"))
    return join_groups(members, unresolved_buckets, "bucket", "doc").drop("count")


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Return the members of unresolved buckets, with one row per document and `anchor`.

    A bucket's anchor is the leader of its most central member.
    """
    unresolved = _filter_unresolved_buckets(
        members, anchor=F.max(F.struct("centrality", "block.leader")).leader
    )
    return unresolved.select(
        "doc", "anchor", "label", "block", "load", "centrality"
    ).distinct()


def _filter_by_seed_coverage(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Keep texts with enough seed coverage from the pooled k-mers of their anchor's other classes.

    `shared` lists those k-mers by position (`place`), each with a `roster`: a fingerprint of the
    texts that contain it. Each anchor's texts are hash-partitioned into packs and pre-aggregated
    to one row per k-mer and pack, so content common to a large group is counted per pack rather
    than per text. K-mers with the same fingerprint, such as those of one passage, occur in the
    same packs and are joined back to each pack as a single row.
    """

    def compute_kmer_keys(pack: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        kmers = extract_word_kmers(pack["text"].combine_chunks(), similarity.kmer_words)
        keys = (
            kmers.labelled
            ^ hash64(pack["anchor"].to_numpy())[parent_indices(kmers.bounds)]
        )
        return keys.view(np.int64), kmers.bounds

    def aggregate_kmers(pack: pa.Table) -> pa.Table:
        keys, offsets = compute_kmer_keys(pack)
        order = np.argsort(keys)
        unique_keys, starts = np.unique(keys[order], return_index=True)
        text_idx = parent_indices(offsets)[order]
        labels, row_hashes = (
            pack[name].to_numpy()[text_idx] for name in ("label", "mark")
        )
        return pa.table(
            {
                "kmer": unique_keys,
                "pack": pack["pack"].take(text_idx[starts]),
                "low": np.minimum.reduceat(labels, starts),
                "high": np.maximum.reduceat(labels, starts),
                "marks": np.bitwise_xor.reduceat(row_hashes, starts),
            }
        )

    def find_seeded_rows(pack: pa.Table, matches: pa.Table) -> pa.Table:
        keys, offsets = compute_kmer_keys(pack)
        kmers = matches["kmers"].combine_chunks()
        match_idx = pc.index_in(keys, kmers.flatten()).fill_null(-1).to_numpy()
        shared_masks = np.split(match_idx >= 0, offsets[1:-1])
        positions = [np.flatnonzero(mask) for mask in shared_masks]
        fingerprints = np.repeat(
            matches["roster"].to_numpy(), kmers.value_lengths().to_numpy()
        )
        entries = struct_array(
            place=np.concatenate(positions),
            roster=fingerprints[match_idx[match_idx >= 0]],
        )
        shared = list_array(entries, lengths_to_offsets(list(map(len, positions))))
        result = pa.table({"seat": pack["seat"], "shared": shared})
        return result.filter(
            [bool(has_seed_coverage(mask, similarity)) for mask in shared_masks]
        )

    anchors = unresolved.groupBy("anchor").agg(
        F.ceil(F.sum("load") * max(block_texts / _PACK_TEXTS, 1)).alias("packs"),
        F.count("*").alias("count"),
    )
    members = written(
        join_groups(unresolved, written(anchors), "anchor", "doc")
        .withColumn("pack", F.xxhash64("anchor", _doc_partition_id("packs")))
        .drop("packs", "count")
        .join(texts.hint("merge"), "doc")
        .withColumn("seat", F.monotonically_increasing_id())
    )
    hashed_members = members.select(
        "pack", "anchor", "label", "text", F.xxhash64("seat").alias("mark")
    )
    schema = "kmer long, pack long, low long, high long, marks long"
    pack_kmers = written(
        hashed_members.groupBy("pack").applyInArrow(aggregate_kmers, schema)
    )
    fingerprint = F.when(F.min("low") != F.max("high"), F.bit_xor("marks"))
    passages = written(
        pack_kmers.groupBy("kmer")
        .agg(
            fingerprint.alias("roster"),
            F.bit_xor("pack").alias("packs"),
            F.count("*").alias("count"),
        )
        .dropna()
        .groupBy("roster", "packs", "count")
        .agg(F.min("kmer").alias("kmer"), F.collect_list("kmer").alias("kmers"))
        .drop("packs")
    )
    pack_passages = join_groups(
        pack_kmers.select("kmer", "pack"), passages, "kmer", "pack"
    )
    seeded_rows = (
        members.select("pack", "anchor", "seat", "text")
        .groupBy("pack")
        .cogroup(pack_passages.select("pack", "kmers", "roster").groupBy("pack"))
        .applyInArrow(
            find_seeded_rows,
            "seat long, shared array<struct<place: long, roster: long>>",
        )
    )
    return members.drop("pack").join(seeded_rows.hint("merge"), "seat")


def _rebucket_by_rare_kmers(
    seeded_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each anchor's texts into finer buckets so that any two similar texts still share one.

    Similar texts either share a rare k-mer or both have enough seed coverage from common ones. This
    holds for any choice of common k-mers; using those of a few central texts keeps buckets small.
    K-mers with the same fingerprint (`roster`), such as those of one passage, form a single bucket.
    """

    def compute_bucket_keys(
        texts: pa.Array, reference_texts: pa.Array, shared: pa.Array
    ) -> pa.Array:
        encoded = reference_texts.dictionary_encode()
        text_kmers = extract_word_kmers(texts, similarity.kmer_words).labelled_by_text()
        common_kmers = extract_word_kmers(
            encoded.dictionary, similarity.kmer_words
        ).labelled_by_text()
        split_points = np.cumsum(shared.value_lengths().to_numpy())[:-1]
        keys = []
        shared_fields = (
            np.split(field.to_numpy(), split_points)
            for field in shared.flatten().flatten()
        )
        for kmers, ref_idx, positions, fingerprints in zip(
            text_kmers, encoded.indices.to_numpy(), *shared_fields
        ):
            is_common = np.zeros(len(kmers), bool)
            is_common[positions] = np.isin(
                kmers[positions], common_kmers[ref_idx], assume_unique=True
            )
            common_key = np.zeros(
                int(has_seed_coverage(is_common, similarity)), np.int64
            )
            keys.append(np.union1d(fingerprints[~is_common[positions]], common_key))
        return list_array(
            np.concatenate(keys), lengths_to_offsets(list(map(len, keys)))
        )

    central_texts = (
        F.max(
            F.when(
                _doc_partition_id(F.lit(_USUAL_TEXTS)) == part,
                F.struct("centrality", "text"),
            )
        )["text"]
        for part in range(_USUAL_TEXTS)
    )
    aggregations = F.concat_ws(" ", *central_texts).alias("usual"), F.count("*").alias(
        "count"
    )
    anchors = written(seeded_docs.groupBy("anchor").agg(*aggregations))
    members = written(
        join_groups(seeded_docs, anchors, "anchor", "doc")
        .withColumn(
            "keys",
            map_shards(compute_bucket_keys, "array<long>", "text", "usual", "shared"),
        )
        .select(
            "doc", "anchor", "label", "block", "load", F.explode("keys").alias("key")
        )
        .select(
            "doc", "label", "block", "load", F.xxhash64("anchor", "key").alias("bucket")
        )
    )
    return _filter_unresolved_buckets(members).distinct()


def _assign_cross_class_blocks(members: DataFrame) -> DataFrame:
    """Assign blocks that cover every pair in a bucket, except pairs within its largest class.

    Members outside that class go to the first (outer) partitions, and members inside it go to the
    remaining (inner) ones. Each block pairs an outer partition with a later partition. Buckets
    with identical members are deduplicated.
    """
    classes = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"),
        F.bit_xor(F.xxhash64("doc")).alias("roster"),
        F.count("*").alias("count"),
    )
    buckets = classes.groupBy("bucket").agg(
        F.max(F.struct("load", "label"))["label"].alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer_parts"),
        F.ceil(F.max("load")).alias("inner_parts"),
        F.bit_xor("roster").alias("roster"),
        F.sum("count").alias("count"),
    )
    multi_class_buckets = written(
        buckets.filter("outer_parts > 0").dropDuplicates(["roster", "largest"])
    )
    outer_parts = F.col("outer_parts")
    in_largest = F.col("label") == F.col("largest")
    part = F.when(in_largest, outer_parts + _doc_partition_id("inner_parts")).otherwise(
        _doc_partition_id(outer_parts)
    )
    n_partners = F.when(in_largest, outer_parts).otherwise(
        outer_parts + F.col("inner_parts")
    )
    block = F.struct(
        "bucket", F.least("part", "partner"), F.greatest("part", "partner")
    )
    return (
        join_groups(
            members.select("bucket", "doc", "label"),
            multi_class_buckets,
            "bucket",
            "doc",
        )
        .withColumn("part", part)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter("part != partner")
        .select("doc", "label", block.alias("block"), F.col("largest").alias("leader"))
    )
