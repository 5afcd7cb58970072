from bisect import bisect_right

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waypost.llm.arrays import Texts, slice_batches
from waypost.llm.frames import bounded_sample, bucket_index

TEXT_LISTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c😀", max_size=40), max_size=8
)


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_are_consistent_with_bytes_split(values):
    texts = Texts.of(pa.array(["dropped", *values], pa.string())[1:])
    expected = [(value or "").encode().split() for value in values]
    spans = texts.words()
    words = texts.cut(spans).to_pylist()
    assert words == sum(expected, []) and spans.counts.tolist() == list(
        map(len, expected)
    )
    hashes = texts.hashes(spans.starts, spans.stops).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(TEXT_LISTS, st.integers(1, 50))
@settings(deadline=None, database=None)
def test_slice_batches_yields_each_row_once(values, size):
    batches = list(
        slice_batches(
            [pa.record_batch({"text": pa.array(values, pa.string())})], "text", size
        )
    )
    assert sum((batch["text"].to_pylist() for batch in batches), []) == values
    assert all(Texts.of(batch["text"]).offsets[-2] < size for batch in batches)


def test_bucket_index_matches_bisect_right(spark):
    cases = [[], [3], [0, 2, 2, 5], [1, 2, 3, 4, 5, 6, 7]]
    buckets = (
        spark.range(-1, 9)
        .select(*(bucket_index(bounds, F.col("id")) for bounds in cases))
        .collect()
    )
    assert np.array(buckets).T.tolist() == [
        [bisect_right(bounds, value) for value in range(-1, 9)] for bounds in cases
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        sorted(bounded_sample(spark.range(0, 5000, 1, partitions), 50, "id").collect())
        for partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(20), 50, "id").count() == 20
