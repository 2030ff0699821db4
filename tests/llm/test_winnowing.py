import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.llm.arrays import Ragged, sizes_to_offsets, mix64
from tripflow.llm.winnowing import fingerprints, sliding_window_argmin

TOKENS_STRATEGY = st.lists(st.integers(1, 4), max_size=30)


def compute_fingerprints(
    rows: list[list[int]], ngram_size: int, min_length: int
) -> list[dict]:
    tokens = Ragged(
        mix64(np.array(sum(rows, []), np.uint64)),
        sizes_to_offsets(list(map(len, rows))),
    )
    ids = pa.record_batch({"row": range(len(rows))})
    return fingerprints(ids, tokens, ngram_size, min_length).to_pylist()


@settings(deadline=None, database=None)
@given(TOKENS_STRATEGY, st.integers(1, 12))
def test_sliding_window_argmin_returns_leftmost_minimum(values, window_size):
    expected = [
        min(range(start, start + window_size), key=values.__getitem__)
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        sliding_window_argmin(
            np.array(values, np.uint64) << np.uint64(32), window_size
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    TOKENS_STRATEGY,
    st.lists(st.integers(1, 4), min_size=10, max_size=10),
    TOKENS_STRATEGY,
    st.integers(1, 10),
)
def test_shared_sequence_yields_common_fingerprint_in_any_context(
    prefix, shared, suffix, ngram_size
):
    records = compute_fingerprints([shared, prefix + shared + suffix], ngram_size, 10)
    assert records[0]["row"] == 0
    assert records[0]["fingerprint"] in {
        record["fingerprint"] for record in records if record["row"] == 1
    }


def test_fingerprints_are_sparse_and_short_rows_are_skipped():
    records = compute_fingerprints([[], [1] * 9, list(range(1, 7_001))], 5, 10)
    assert {record["row"] for record in records} == {2}
    assert 1_800 < len(records) < 2_200
