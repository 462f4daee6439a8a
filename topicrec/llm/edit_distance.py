"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003)."""


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only the band of ``2 * max_edits + 1`` diagonals around the main diagonal affects the result.
    Deltas between adjacent cells in a column of the band are stored as bit vectors, so a few
    integer operations advance the whole column. Values never decrease along a diagonal, so the
    search exits as soon as the final cell's diagonal exceeds ``max_edits``.
    """
    shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    band_mask = (2 << 2 * max_edits) - 1
    final_diagonal_bit = 1 << (max_edits + distance)
    # Bit b of a column represents the cell b - max_edits rows below the main diagonal.
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    for column, character in enumerate(shorter):
        band_start, matches = column - max_edits, 0
        row = longer.find(character, max(band_start, 0), column + max_edits + 1)
        while row >= 0:
            matches |= 1 << (row - band_start)
            row = longer.find(character, row + 1, column + max_edits + 1)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = horizontal_pos & (diagonal_zero >> 1)
        vertical_pos = (
            horizontal_neg | ~(horizontal_pos | (diagonal_zero >> 1))
        ) & band_mask
    return True


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix and reverse both strings, preserving edit distance."""
    start = _common_prefix_length(first, second)
    first = first[start:][::-1]
    second = second[start:][::-1]
    start = _common_prefix_length(first, second)
    return first[start:], second[start:]


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first[low:middle] == second[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
