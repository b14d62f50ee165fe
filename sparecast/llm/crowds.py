"""Prefix filtering (Chaudhuri et al. 2006) to split oversized buckets of texts that share only a template.

Pages from one site have largely matching signatures without being duplicates, and comparing all pairs would take
quadratic time. However, at most `spare` of a text's shingles can be missing from a similar text. With shingles ordered
rarest first, two similar texts must therefore share one in their prefixes, their first `spare` + 1 shingles. A text
whose entire prefix is rare is `distinctive`: it only needs comparing with the few other texts that contain those
shingles, and can be removed from the oversized bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from sparecast.llm import arrays
from sparecast.llm.corpus import annotate, make_batch_builder, compute_shard_count
from sparecast.llm.minhash import SimilaritySettings
from sparecast.llm.parcels import Route, make_records, assign_shards
from sparecast.operators.joins import semi_join
from sparecast.session import materialize

# An inverted index posting: a shingle (`key`) and the hash of a text that contains it (`holder`).
POSTING_DTYPE = np.dtype([("key", "u8"), ("holder", "i8")])

# One row per rare shingle of a text. Shingles that occur in the same set of texts share a `group`.
RARE_SHINGLES_SCHEMA = "holder long, group long, n_holders long"

SHARD_BYTES = 4 * 2**20


def _cap_postings(holdings: np.ndarray, enough: int) -> np.ndarray:
    """Keep at most `enough` postings per shingle, the number needed to identify it as common."""
    order = np.argsort(holdings["key"])
    keys = holdings["key"][order]
    return np.delete(holdings, order[enough:][keys[enough:] == keys[:-enough]])


def _find_rare_shingles(
    texts: DataFrame, similarity: SimilaritySettings, max_holders: int
) -> DataFrame:
    """Return the shingles that occur in at most `max_holders` of the `texts`, as `RARE_SHINGLES_SCHEMA` rows."""
    n_shards = compute_shard_count(texts, SHARD_BYTES)
    cap_postings = partial(_cap_postings, enough=max_holders + 1)
    route = Route(
        POSTING_DTYPE,
        n_shards,
        lambda holdings: assign_shards(holdings["key"], n_shards),
        combine=cap_postings,
    )
    build_batch = make_batch_builder(RARE_SHINGLES_SCHEMA)

    def build_postings(chunk: pa.RecordBatch) -> np.ndarray:
        shingle_sets = similarity.shingle_sets(chunk["text"])
        text_hashes = np.repeat(
            chunk["holder"].to_numpy(), list(map(len, shingle_sets))
        )
        return cap_postings(
            make_records(
                POSTING_DTYPE, key=np.concatenate(shingle_sets), holder=text_hashes
            )
        )

    def select_rare_shingles(packed_postings: pa.Table) -> pa.Table:
        postings = route.unpack(packed_postings)
        postings = postings.take(np.argsort(postings["key"]))
        run_offsets = arrays.find_run_offsets(postings["key"])
        # The `holder` values are hashes, so their sum is an order-independent ID for the set of texts.
        group_ids = np.add.reduceat(postings["holder"], run_offsets[:-1])
        sizes = np.diff(run_offsets)
        columns = (
            postings["holder"],
            np.repeat(group_ids, sizes),
            np.repeat(sizes, sizes),
        )
        return pa.table(
            build_batch(*(column[columns[-1] <= max_holders] for column in columns))
        )

    return route.send(texts.select("holder", "text"), build_postings).applyInArrow(
        select_rare_shingles, RARE_SHINGLES_SCHEMA
    )


def _build_prefix_groups(
    texts: DataFrame, similarity: SimilaritySettings, max_holders: int
) -> DataFrame:
    """Return each `group` of rare shingles in a text's prefix, and whether the text is `distinctive`."""
    rare_groups = _find_rare_shingles(texts, similarity, max_holders).groupBy(
        "holder", "group", "n_holders"
    )
    rare_groups = rare_groups.agg(count("*").alias("n_rare")).join(
        texts.drop("text").hint("merge"), "holder"
    )
    text_window = Window.partitionBy("holder")
    n_rarer = F.sum("n_rare").over(text_window.orderBy("n_holders", "group")) - col(
        "n_rare"
    )
    rare_groups = rare_groups.withColumns(
        {
            "n_rarer": n_rarer,
            "distinctive": F.sum("n_rare").over(text_window) > col("spare"),
        }
    )
    return materialize(
        rare_groups.filter("n_rarer <= spare").select(
            "id", "holder", "group", "distinctive"
        ),
        "prefixes",
    )


def disperse(
    crowds: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    max_holders: int,
) -> DataFrame:
    """Split the oversized buckets in `crowds` (`id`, `group`) so that members with similar `texts` still share a group.

    Distinctive members move to new groups of at most `max_holders`. The others remain in their buckets and are also
    added to any new group that may contain a match. An ID with several texts remains unless all of them are distinctive.
    """

    def compute_max_unmatched(chunk: pa.RecordBatch) -> list[list[int]]:
        return [
            [
                len(shingles) * (100 - similarity.percent) // 100
                for shingles in similarity.shingle_sets(chunk["text"])
            ]
        ]

    texts = semi_join(
        texts.select(col("doc_id").alias("id"), "text"), crowds, ["id"]
    ).distinct()
    texts = materialize(
        annotate(
            texts.withColumn("holder", xxhash64("id", "text")),
            compute_max_unmatched,
            "spare long",
        ),
        "crowds",
    )
    prefixes = _build_prefix_groups(texts, similarity, max_holders)
    non_distinctive_df = texts.join(
        prefixes.filter("distinctive").select("holder").hint("merge"),
        "holder",
        "left_anti",
    )
    group_window = Window.partitionBy("group")
    is_candidate_group = F.max("distinctive").over(group_window) & (
        count("*").over(group_window) > 1
    )
    regrouped_df = (
        prefixes.withColumn("needed", is_candidate_group)
        .filter("needed")
        .select("id", "group")
    )
    return (
        semi_join(crowds, non_distinctive_df, ["id"])
        .select("id", "group")
        .unionByName(regrouped_df)
        .distinct()
    )
