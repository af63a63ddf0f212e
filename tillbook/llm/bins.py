"""Bin packing within a single task: best-fit decreasing followed by swap-based local search."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import combinations

Bin = list[int]
ItemGroup = tuple[int, ...]


def assign_bins(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's zero-based bin index and its offset within that bin."""
    slots_by_size = defaultdict(list)
    for bin_id, items in enumerate(
        improve_packing(best_fit_decreasing(sizes, capacity), capacity)
    ):
        offset = 0
        for size in items:
            slots_by_size[size].append((bin_id, offset))
            offset += size
    return [slots_by_size[size].pop() for size in sizes]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until no swap helps or the bin count hits its lower bound.

    A swap moves one or two items, or exchanges one for one or two for one, and always shifts load
    to the fuller bin. Each swap therefore increases the sum of squared loads and concentrates the
    free space in fewer bins until they are empty.

    The search reaches a local optimum when the items that would fit are all in full bins. Two
    perturbations then exchange items with full bins to enable new swaps. The result is accepted if
    it has fewer bins and no lower sum of squared loads; otherwise the search stops.
    """
    best = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, best)) // capacity)
    best = _run_local_search(best, capacity, min_bins)
    while len(best) > min_bins:
        candidate = [list(items) for items in best]
        for perturb in (_swap_for_small_items, _swap_for_large_items):
            if len(candidate) > min_bins:
                perturb(candidate, capacity)
                candidate = _run_local_search(candidate, capacity, min_bins)
        if len(candidate) == len(best) or _sum_squared_loads(
            candidate
        ) < _sum_squared_loads(best):
            break
        best = candidate
    return best


def _sum_squared_loads(bins: list[Bin]) -> int:
    return sum(sum(items) ** 2 for items in bins)


def _run_local_search(bins: list[Bin], capacity: int, min_bins: int) -> list[Bin]:
    while len(bins) > min_bins and _run_swap_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _swap_for_large_items(bins: list[Bin], capacity: int) -> None:
    """Swap each underfull bin's smallest item for a full bin's largest item, if it fits.

    This moves free space to bins with different items, where it may enable further swaps.
    """
    full_bins = sorted(
        (max(b), bin_id) for bin_id, b in enumerate(bins) if sum(b) == capacity
    )
    for target in [items for items in bins if 0 < sum(items) < capacity]:
        outgoing = min(target)
        index = (
            bisect_right(full_bins, (outgoing + capacity - sum(target), len(bins))) - 1
        )
        if index >= 0 and full_bins[index][0] > outgoing:
            incoming, other_id = full_bins.pop(index)
            _move_items((outgoing,), target, bins[other_id])
            _move_items((incoming,), bins[other_id], target)


def _swap_for_small_items(bins: list[Bin], capacity: int) -> None:
    """Give each underfull bin the smallest item available from a full bin in an equal-load swap."""
    groups_by_load: dict[int, list[tuple[int, int, ItemGroup]]] = defaultdict(list)
    for bin_id, items in enumerate(bins):
        if sum(items) == capacity:
            for group in _list_item_groups(items):
                heappush(groups_by_load[sum(group)], (min(group), bin_id, group))
    swapped_ids = set()
    for target in (items for items in bins if sum(items) < capacity):
        candidates = []
        for outgoing in _list_item_groups(target):
            matches = groups_by_load[sum(outgoing)]
            while matches and matches[0][1] in swapped_ids:
                heappop(matches)
            if matches and matches[0][0] < min(outgoing):
                candidates.append((*matches[0], outgoing))
        if candidates:
            _, other_id, incoming, outgoing = min(candidates)
            _move_items(outgoing, target, bins[other_id])
            _move_items(incoming, bins[other_id], target)
            swapped_ids.add(other_id)


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with the others. Return whether any swap occurred."""
    swap_index = _SwapIndex(bins)
    heap = [(-sum(items), bin_id) for bin_id, items in enumerate(bins)]
    heapify(heap)
    swapped = False
    while heap:
        negative_load, bin_id = heappop(heap)
        target = bins[bin_id]
        if not target or sum(target) != -negative_load:
            continue
        swap_index.withdraw(bin_id)
        while swap := swap_index.best_trade(target, capacity - sum(target)):
            outgoing, other_id, incoming = swap
            _move_items(outgoing, target, bins[other_id])
            _move_items(incoming, bins[other_id], target)
            swap_index.offer(other_id, bins[other_id])
            heappush(heap, (-sum(bins[other_id]), other_id))
            swapped = True
    return swapped


class _SwapIndex:
    """Index of the single items and pairs available for swapping, keyed by total size."""

    def __init__(self, bins: Sequence[Bin]) -> None:
        self._offers: dict[int, list[tuple[int, int, ItemGroup]]] = {}
        self._totals: list[int] = []
        # Per-bin versions for lazy deletion: an entry is stale once its bin's version changes.
        self._editions = [0] * len(bins)
        for bin_id in sorted(range(len(bins)), key=lambda i: -sum(bins[i])):
            self.offer(bin_id, bins[bin_id])

    def withdraw(self, bin_id: int) -> None:
        self._editions[bin_id] += 1

    def offer(self, bin_id: int, items: Bin) -> None:
        self.withdraw(bin_id)
        for group in _list_item_groups(items):
            total = sum(group)
            if total not in self._offers:
                self._offers[total] = []
                insort(self._totals, total)
            self._offers[total].append((bin_id, self._editions[bin_id], group))

    def best_trade(
        self, items: Bin, free_space: int
    ) -> tuple[ItemGroup, int, ItemGroup] | None:
        """Return the (outgoing, other bin ID, incoming) swap that fills the most space, if any."""
        best, best_gain = None, 0
        # On equal gain, prefer moving more items out, which gives other bins more swap options.
        for outgoing in [*reversed(_list_item_groups(items)), ()]:
            if best_gain == free_space:
                break
            if candidate := self._largest(
                above=sum(outgoing) + best_gain, up_to=sum(outgoing) + free_space
            ):
                other_id, incoming = candidate
                best = (outgoing, other_id, incoming)
                best_gain = sum(incoming) - sum(outgoing)
        return best

    def _largest(self, above: int, up_to: int) -> tuple[int, ItemGroup] | None:
        index = bisect_right(self._totals, up_to) - 1
        while index >= 0 and self._totals[index] > above:
            entries = self._offers[self._totals[index]]
            while entries:
                bin_id, version, group = entries[-1]
                if version == self._editions[bin_id]:
                    return bin_id, group
                entries.pop()
            del self._offers[self._totals.pop(index)]
            index -= 1
        return None


def _list_item_groups(items: Bin) -> list[ItemGroup]:
    """Return all distinct groups of one or two items."""
    counts = Counter(items)
    same_size_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [*zip(counts), *same_size_pairs, *combinations(counts, 2)]


def _move_items(group: ItemGroup, source: Bin, target: Bin) -> None:
    for size in group:
        source.remove(size)
        target.append(size)
