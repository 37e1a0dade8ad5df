"""Weighted allocation: exact capped shares and integer apportionment."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    amount: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``amount`` by weight, redistributing any excess to shares still below their caps."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), amount * weights[index] / remaining_weight
        )
        amount -= shares[index]
        remaining_weight -= weights[index]
    return shares


def apportion_sainte_lague(votes: Sequence[Fraction], total_seats: int) -> list[int]:
    """Apportion seats using the Sainte-Laguë method.

    Each seat goes to the highest quotient ``votes / (2 * seats + 1)``, with ties going to the
    lowest index. Rounding with a slightly oversized divisor reproduces the initial assignments in
    one step, so at most as many seats as there are parties remain to be assigned one at a time.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    seats_per_vote = Fraction(max(2 * total_seats - len(votes), 0), 2) / total_votes
    seats = [math.floor(count * seats_per_vote + Fraction(1, 2)) for count in votes]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * seats[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(total_seats - sum(seats)):
        party = heap[0][1]
        seats[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return seats
