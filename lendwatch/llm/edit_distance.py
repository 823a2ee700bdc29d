"""Bounded Levenshtein distance using the banded bit-parallel algorithm (Hyyrö, 2003)."""

from bisect import bisect_left


def bounded_edit_distance(left: str, right: str, max_distance: int) -> int | None:
    """Return the edit distance between two strings, or None if it exceeds `max_distance`."""
    shorter, longer = sorted((left, right), key=len)
    distance = length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return None
    for _ in range(2):
        prefix_length = _common_prefix_length(shorter, longer)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]

    # Bit k represents the cell k - max_distance rows below the main diagonal. `vertical_pos` and
    # `vertical_neg` mark the cells that differ from the cell above by +1 and -1 respectively.
    band_width = 2 * max_distance + 1
    band_mask = (1 << band_width) - 1
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask ^ vertical_neg
    padded = [None] * max_distance + list(longer)
    for position, char in enumerate(shorter):
        window = padded[position : position + band_width]
        matches = sum(
            1 << bit for bit, window_char in enumerate(window) if window_char == char
        )
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        # Track the final cell's diagonal. Distances never decrease along it, so early exit is safe.
        distance += ~diagonal_zero >> (max_distance + length_diff) & 1
        if distance > max_distance:
            return None
    return distance


def _common_prefix_length(shorter: str, longer: str) -> int:
    lengths = range(1, len(shorter) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not longer.startswith(shorter[:length])
    )
