"""Apply BPE merges in rank order to determine which lattice arcs the model prefers."""

from heapq import heapify, heappop, heappush


def merged_starts(ranks: dict[str, float], text: str) -> list[int | None]:
    """Return the start of the merged piece ending at each offset of ``text``, or None mid-piece.

    Adjacent pieces are merged while their concatenation is in ``ranks``, lowest rank first and
    leftmost first on ties.
    """
    length, get_rank = len(text), ranks.get
    starts = list(range(-1, length))
    stops = list(range(1, length + 2))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, stop = heappop(heap)
        if stops[start] != middle or stops[middle] != stop:
            continue
        starts[stop], stops[start] = start, stop
        starts[middle] = stops[middle] = None
        if start and (rank := get_rank(text[starts[start] : stop])) is not None:
            heappush(heap, (rank, starts[start], start, stop))
        if stop < length and (rank := get_rank(text[start : stops[stop]])) is not None:
            heappush(heap, (rank, start, stop, stops[stop]))
    return starts
