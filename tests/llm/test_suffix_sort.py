import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TextGenerator
from tripflow.llm.spill import ExternalPriorityQueue, concat_with_spill, zeros
from tripflow.llm.suffix_sort import PADDING, SuffixSorter


def make_sorter(text: bytes, max_lcp: int, memory: int) -> SuffixSorter:
    return SuffixSorter(np.frombuffer(text + bytes(PADDING), np.uint8), max_lcp, memory)


def assert_suffixes_sorted(text: bytes, max_lcp: int, memory: int) -> None:
    batches = make_sorter(text, max_lcp, memory).descending()
    actual = [
        pair
        for positions, lcp in batches
        for pair in zip(positions.tolist(), lcp.tolist())
    ]
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp = [
        len(os.path.commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
        for a, b in zip(expected_order, [len(text), *expected_order])
    ]
    assert actual == list(zip(expected_order, lcp))


def fibonacci_word(min_length: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab", b"cba", b"abab"]),
        max_size=60,
    ),
    st.sampled_from([3, 255]),
    st.sampled_from([64, 1_000, 1 << 20]),
)
def test_suffix_order_and_lcp_match_naive_sort(parts, max_lcp, memory):
    assert_suffixes_sorted(b"".join(parts), max_lcp, memory)


@pytest.mark.parametrize("memory", [4_096, 1 << 22])
@pytest.mark.parametrize(
    "text",
    [
        b"a" * 700,
        fibonacci_word(4_000),
        (TextGenerator().text(300) * 3).encode(),
        bytes(range(256)) * 4,
    ],
    ids=["one letter", "deep recursion", "prose", "every byte"],
)
def test_sorts_pathological_inputs_in_memory_and_on_disk(text, memory):
    assert_suffixes_sorted(text, 100, memory)


def test_sorts_oversized_shard_with_bounded_memory():
    memory = 1 << 17
    text = np.random.default_rng(0).integers(97, 101, 8 * memory, np.uint8).tobytes()
    sorter = make_sorter(text, 40, memory)
    position_sum = 0
    last_prefix = b"\xff"
    tracemalloc.start()
    for positions, _ in sorter.descending():
        assert last_prefix >= (last_prefix := text[positions[0] : positions[0] + 40])
        position_sum += int(positions.sum())
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert position_sum == len(text) * (len(text) - 1) // 2
    # In memory, the suffix array and LCP array alone would take five bytes per input byte.
    assert peak_bytes < 2 * len(text)


@pytest.mark.parametrize("memory", [0, 100, 1 << 20])
def test_priority_queue_is_fifo_for_equal_priorities(memory):
    rng = np.random.default_rng(1)
    queue = ExternalPriorityQueue(2, np.int32, memory)
    pushed = []
    for run in range(20):
        tuples = np.array([np.sort(rng.integers(5, size=7)), 7 * run + np.arange(7)])
        queue.push(tuples)
        pushed += tuples.T.tolist()
    popped = []
    while queue.least() < np.inf:
        popped += queue.pop(queue.least() + 1, 4).T.tolist()
    assert popped == sorted(pushed)


def test_spilled_arrays_leave_no_files(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    assert concat_with_spill([np.arange(3), np.arange(2)], np.int32, 8).tolist() == [
        0,
        1,
        2,
        0,
        1,
    ]
    assert not zeros(100, bool, 8).any()
    assert list(tmp_path.iterdir()) == []
