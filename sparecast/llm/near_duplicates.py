"""Near-duplicate clustering using a multi-index Hamming join (Norouzi et al. 2012) on MinHash signatures.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Each signature chunk is indexed once per combination of positions allowed to mismatch. Signatures within the
   distance threshold then share a key, and those candidate pairs connect documents into neighbourhoods.
3. Only texts that belong to a neighbourhood are shuffled, to verify the candidate pairs on their full shingle sets.

Buckets and neighbourhoods with many dissimilar members are split by their rare shingles.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
)

from sparecast.llm import crowds
from sparecast.llm.components import connected_components
from sparecast.llm.corpus import annotate, select_texts
from sparecast.llm.linking import GroupSplitter, link_within_groups
from sparecast.llm.minhash import SimilaritySettings
from sparecast.operators.joins import broadcast_if_small, materialize_lookup
from sparecast.session import materialize, get_task_count

BLOCK_ROWS = 256
BLOCK_BYTES = 4 * 2**20


def build_index_keys(
    signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one (`id`, `group`) index key per `signature` chunk and combination of omitted symbols."""
    symbol_bytes = similarity.bits // 8
    chunk_size = similarity.chunk_size
    chunks = signatures.withColumn(
        "chunk", explode(lit(list(range(similarity.n_chunks))))
    )
    symbols = [
        substring(
            "signature",
            (col("chunk") * chunk_size + i) * symbol_bytes + 1,
            symbol_bytes,
        )
        for i in range(chunk_size)
    ]
    keys = (
        xxhash64("chunk", lit(combination_id), *(symbols[i] for i in positions))
        for combination_id, positions in enumerate(
            combinations(range(chunk_size), chunk_size - similarity.chunk_errors)
        )
    )
    return chunks.select("id", explode(array(*keys)).alias("group"))


def _get_bucket_members(
    signatures: DataFrame, similarity: SimilaritySettings, block_rows: int
) -> DataFrame:
    """Return the index keys shared by multiple signatures, with the bucket `size` and a `pivot` for large buckets."""
    keys = build_index_keys(
        signatures.repartition(get_task_count(signatures.sparkSession), "id"),
        similarity,
    )
    buckets = (
        keys.groupBy("group")
        .agg(count("*").alias("size"), F.min("id").alias("pivot"))
        .filter("size > 1")
    )
    buckets = buckets.withColumn("pivot", when(col("size") > block_rows, col("pivot")))
    return materialize(
        keys.join(materialize_lookup(buckets, "buckets"), "group"), "bucket-members"
    )


def find_hamming_neighbourhoods(
    signatures: DataFrame,
    similarity: SimilaritySettings,
    block_rows: int = BLOCK_ROWS,
    splitter: GroupSplitter | None = None,
) -> DataFrame:
    """Cluster `signatures` (`id`, `signature`) by linking every pair within the Hamming distance threshold.

    Returns each linked `id` with its `group` and a `centrality` that is highest for the most representative member.
    If the texts are available, `splitter` can separate members of large buckets that are provably dissimilar.
    """
    members = _get_bucket_members(signatures, similarity, block_rows)
    payloads = signatures.join(
        broadcast_if_small(members.select("id").distinct()), "id", "left_semi"
    )
    with_payloads = members.join(
        materialize_lookup(
            payloads.withColumnRenamed("signature", "payload"), "signatures"
        ),
        "id",
    )
    with_payloads = with_payloads.withColumn("weight", lit(1 / block_rows))
    edges = link_within_groups(with_payloads, similarity.signature_test, splitter)
    centralities = members.groupBy("id").agg(F.sum("size").alias("centrality"))
    return connected_components(edges).toDF("id", "group").join(centralities, "id")


def _verify_candidate_pairs(
    texts: DataFrame,
    neighbourhoods: DataFrame,
    similarity: SimilaritySettings,
    block_rows: int,
    splitter: GroupSplitter,
) -> DataFrame:
    weight = greatest(lit(1 / block_rows), octet_length("payload") / BLOCK_BYTES)
    members = texts.toDF("id", "payload").join(
        materialize_lookup(neighbourhoods, "neighbourhoods"), "id"
    )
    members = materialize(members.distinct().withColumn("weight", weight), "neighbours")
    most_central = max_by("id", struct("centrality", "id")).alias("pivot")
    oversized_groups = (
        members.groupBy("group")
        .agg(most_central, F.sum("weight").alias("total"))
        .filter("total > 1")
    )
    members = members.join(
        materialize_lookup(oversized_groups.drop("total"), "crowded"), "group", "left"
    )
    return link_within_groups(members, similarity.text_test, splitter)


def group_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Documents are linked if their similarity
    meets or exceeds the threshold, and each component is identified by its smallest `doc_id`. `block_rows` limits
    how many rows a task compares at once and does not affect the result.

    Null or blank texts have no shingles and are never linked. Long texts are compared without truncation. Rows that
    share an ID are treated as one document, with the links of all their texts. Rows with a null ID are never linked,
    have no component and are always kept.
    """
    texts = select_texts(documents)
    sketches = annotate(
        texts,
        similarity.sketches,
        "n_shingles long, digest binary, signature binary",
        drops=["text"],
    )
    sketches = materialize(sketches, "sketches")
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    shingle_sets = valid_sketches.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("id"), count("*").alias("n_copies")
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")
    representatives = broadcast_if_small(
        shingle_sets.filter("n_copies > 1").select("digest", "id")
    )
    exact_edges = valid_sketches.join(representatives, "digest").select(
        col("doc_id").alias("node"), col("id").alias("parent")
    )

    splitter = partial(
        crowds.disperse, texts=texts, similarity=similarity, max_holders=block_rows
    )
    neighbourhoods = find_hamming_neighbourhoods(
        shingle_sets.select("id", "signature"), similarity, block_rows, splitter
    )
    edges = exact_edges.unionByName(
        _verify_candidate_pairs(texts, neighbourhoods, similarity, block_rows, splitter)
    )
    roots = broadcast_if_small(
        connected_components(edges).withColumnRenamed("node", "doc_id")
    )
    component_id = coalesce("root", "doc_id")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, `text` and the `carry` columns of the documents that `group_duplicates` keeps.

    Rows that share a kept ID are deduplicated to the first one when sorted by those columns.
    """
    keep_flags = group_duplicates(documents, similarity).filter(
        col("doc_id").isNotNull()
    )
    keep_flags = keep_flags.groupBy("doc_id", "kept").agg(count("*").alias("n_rows"))
    duplicate_ids = materialize(
        keep_flags.filter(~col("kept") | (col("n_rows") > 1)), "duplicates"
    )
    texts = select_texts(documents, carry)
    repeated_rows = texts.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated = (
        repeated_rows.groupBy("doc_id")
        .agg(F.min(struct("text", *carry)).alias("row"))
        .select("doc_id", "row.*")
    )
    return texts.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    ).unionByName(deduplicated)
