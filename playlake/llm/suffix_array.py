"""Find long repeated substrings in a token stream using a suffix array."""

import numpy as np

from playlake.llm.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane): each pass sorts only the suffixes that are still tied, by the
    rank of the suffix at twice the previous pass's offset.
    """
    size = len(tokens)
    order = np.argsort(tokens)
    # A suffix's rank is 1 + the first sorted position of its tie group. The empty suffix has rank 0.
    rank = np.zeros(size + 1, np.int64)
    positions = np.arange(size)
    keys = tokens[order]
    prefix_length = 1
    while len(positions):
        is_group_start = run_start_mask(keys)
        rank[order[positions]] = np.maximum.accumulate(
            np.where(is_group_start, positions + 1, 0)
        )
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[positions]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + prefix_length, size)]
        key_order = np.argsort(keys)
        order[positions], keys, prefix_length = (
            tied[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


def find_repeated_runs(
    tokens: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every repeated run of `length` tokens, and a group id shared by identical runs.

    Each group is a range of the suffix array in which adjacent suffixes share a prefix of `length` tokens. A
    longer repeated substring is covered by the runs it contains.
    """
    order = build_suffix_array(tokens)
    order = order[order <= len(tokens) - length]
    candidates = np.arange(1, len(order))
    for offset in reversed(range(length)):
        candidates = candidates[
            tokens[order[candidates] + offset] == tokens[order[candidates - 1] + offset]
        ]
    matches_previous = np.zeros(len(order) + 1, bool)
    matches_previous[candidates] = True
    repeated = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    return order[repeated], np.cumsum(~matches_previous[repeated]) - 1
