"""T-occurrence search: find the ids that appear in at least T sorted posting lists.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). Both take a ``next_eligible`` callback that returns the smallest
id the caller still needs at or above a given id, so that all other ids can be skipped too.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

# The paper's coefficient for the cost of a binary search relative to a heap operation.
PROBE_COST = 0.0085

PostingLists = Sequence[Sequence[int]]


def divide_skip(
    posting_lists: PostingLists,
    threshold: int,
    next_eligible: Callable[[int], float] = int,
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) in id order for each eligible id that appears in at least ``threshold`` lists.

    The longest lists are excluded from the merge and probed only for candidates that occur often
    enough in the short lists to still reach the threshold. All lists must be non-empty.
    """
    if len(posting_lists) < threshold:
        return
    posting_lists = sorted(posting_lists, key=len)
    n_long = min(
        threshold - 1,
        int(threshold / (PROBE_COST * math.log2(len(posting_lists[-1])) + 1)),
    )
    short_lists = posting_lists[: len(posting_lists) - n_long]
    long_lists = posting_lists[len(posting_lists) - n_long :]
    for candidate_id, count in merge_skip(
        short_lists, threshold - n_long, next_eligible
    ):
        max_count = count + n_long
        for postings in long_lists:
            if (
                postings[bisect_left(postings, candidate_id, 0, len(postings) - 1)]
                != candidate_id
            ):
                max_count -= 1
                if max_count < threshold:
                    break
        else:
            yield candidate_id, max_count


def merge_skip(
    posting_lists: PostingLists,
    threshold: int,
    next_eligible: Callable[[int], float] = int,
) -> Iterator[tuple[int, int]]:
    """Yield the same results as :func:`divide_skip` using a heap merge, skipping ids that cannot reach the threshold."""
    heap = [(postings[0], list_idx) for list_idx, postings in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_id = heap[0][0]
        eligible_id = next_eligible(min_id)
        if eligible_id == math.inf:
            return
        target_id, popped = max(eligible_id, min_id + 1), []
        while heap and heap[0][0] < target_id:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) < threshold:
            popped += [
                heapq.heappop(heap)[1] for _ in range(threshold - 1 - len(popped))
            ]
            target_id = heap[0][0]
        elif eligible_id == min_id:
            yield min_id, len(popped)
        for list_idx in popped:
            pos = bisect_left(posting_lists[list_idx], target_id)
            if pos < len(posting_lists[list_idx]):
                heapq.heappush(heap, (posting_lists[list_idx][pos], list_idx))
