"""Tests for the vectorised helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm import arrays
from sparecast.llm.corpus import iter_chunks
from sparecast.llm.parcels import PACKED_RECORDS_SCHEMA, Route, make_records
from sparecast.llm.words import TokenizedTexts
from tests.comparison import assert_rows_match
from tests.llm.made_up import (
    ascii_lower,
    create_documents_df,
    sliding_windows,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("abAÉé漢 \n\t\x1c\xa0", max_size=25), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_and_window_hashes_match_reference(texts):
    tokenized = TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], fold_case=True
    )
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert (
        arrays.to_list_array(
            tokenized.vocabulary.take(tokenized.ids), tokenized.bounds
        ).to_pylist()
        == expected
    )
    windows = [window for words in expected for window in sliding_windows(words, 2)]
    hashes = tokenized.windows(2)[1]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_merges_overlapping_and_adjacent_ranges_only_within_groups():
    merged = arrays.merge_ranges_by_group(
        *np.array([(1, 0, 2), (0, 4, 9), (0, 5, 6), (0, 9, 11), (0, 0, 3)]).T
    )
    assert list(zip(*merged)) == [(0, 0, 3), (0, 4, 11), (1, 0, 2)]


def test_chunking_preserves_whole_rows_and_order():
    texts = ["x" * 30, None, "y" * 500, "", *["z" * 20] * 40]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], limit=100)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(map(len, filter(None, chunk_texts[1:]))) <= 100 for chunk_texts in chunks
    )


def test_multi_hop_shuffle_routes_records_to_target_shard(spark):
    record_dtype = np.dtype([("number", "i8"), ("half", "i4")])
    route = Route(record_dtype, 20, lambda records: records["number"] % 20, fan_out=3)

    def unpack_shard(packed_records: pa.Table) -> pa.Table:
        records = route.unpack(packed_records)
        fields = {name: records[name] for name in record_dtype.names}
        return pa.table(
            {"shard": [packed_records["shard"][0]] * len(records), **fields}
        )

    def build_records(chunk):
        return make_records(
            record_dtype,
            number=chunk["doc_id"].to_numpy(),
            half=chunk["doc_id"].to_numpy() // 2,
        )

    documents_df = create_documents_df(
        spark, [(doc_id, "x") for doc_id in range(100)]
    ).select("doc_id", "text")
    routed_df = route.send(documents_df, build_records).applyInArrow(
        unpack_shard, "shard long, number long, half int"
    )
    assert_rows_match(
        routed_df, [(doc_id % 20, doc_id, doc_id // 2) for doc_id in range(100)]
    )


@pytest.mark.parametrize("n_used_shards", [20, 1], ids=["even", "one hot shard"])
def test_intermediate_hop_unpacks_task_output_in_bounded_batches(spark, n_used_shards):
    record_dtype = np.dtype([("number", "i8")])
    n_chunks = 40
    records_per_chunk = 250_000

    def check_batch_size(records):
        assert records.nbytes < 20 * 2**20
        return records

    route = Route(
        record_dtype,
        20,
        lambda records: records["number"] % n_used_shards,
        combine=check_batch_size,
        fan_out=16,
    )

    def generate_packed_batches(batches):
        for _ in range(sum(map(len, batches))):
            yield from route.pack(
                make_records(record_dtype, number=np.arange(records_per_chunk))
            ).to_batches()

    def count_records(packed_records):
        return pa.table(
            {
                "shard": packed_records["shard"][:1],
                "n": [len(route.unpack(packed_records))],
            }
        )

    packed_df = spark.range(n_chunks, numPartitions=1).mapInArrow(
        generate_packed_batches, PACKED_RECORDS_SCHEMA
    )
    counts_df = route.deliver(packed_df).applyInArrow(
        count_records, "shard long, n long"
    )
    assert dict(counts_df.collect()) == dict.fromkeys(
        range(n_used_shards), n_chunks * records_per_chunk // n_used_shards
    )
