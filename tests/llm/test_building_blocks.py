"""The vectorised parts that run inside tasks, against plain Python."""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from hourmill.llm import blocks
from hourmill.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from hourmill.llm.arrays import rank_rows
from hourmill.llm.byte_network import ByteNetwork
from hourmill.llm.elias_fano import EliasFano
from hourmill.llm.simhash import HammingIndex
from hourmill.llm.texts import Texts, Words, non_whitespace_mask
from tests.llm.brute_force import words

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
NUMBERS = some.integers(0, 5) | some.integers(0, 2**62)
ROWS = some.lists(some.tuples(NUMBERS, NUMBERS, NUMBERS), min_size=1)


@hypothesis_settings
@given(ROWS)
def test_rows_of_any_width_are_ranked_like_tuples(rows):
    distinct, ranks = rank_rows(list(np.array(rows).T))
    ordered = sorted(set(rows))
    assert [rows[index] for index in distinct] == ordered
    assert ranks.tolist() == list(map(ordered.index, rows))


@hypothesis_settings
@given(ROWS, some.lists(some.integers(-(2**63), 2**63 - 1)))
def test_a_block_gives_back_its_rows(rows, extra):
    columns = np.array(sorted(rows)).T
    *gaps, last = blocks.unpack(blocks.pack([*blocks.delta_encode(columns), extra]))
    assert np.array_equal(blocks.delta_decode(gaps), columns)
    assert last.tolist() == extra


@pytest.mark.parametrize("length", [1, 7, 5000])
@pytest.mark.parametrize("largest", [1, 3000, 2**60])
def test_elias_fano_reads_and_searches_like_a_sorted_list(length, largest):
    chance = np.random.default_rng(length)
    values = np.sort(
        chance.integers(largest, size=length) >> chance.choice([0, 9], length)
    )
    coded = EliasFano.of(values)
    indexes = chance.integers(length, size=20)
    assert np.array_equal(coded[indexes], values[indexes])
    targets = np.concatenate([values[indexes], values[indexes] + 1, [0, 2 * largest]])
    places, equal = coded.successor(targets)
    assert places.tolist() == [bisect_left(values, target) for target in targets]
    assert np.array_equal(equal, np.isin(targets, values))


def test_elias_fano_needs_about_two_bits_more_than_the_mean_gap():
    coded = EliasFano.of(np.arange(100_000) * 16)
    assert 8 * sum(map(len, coded.parts)) / 100_000 < 6.5


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 4), (9, 4), (15, 8)])
def test_the_hamming_index_finds_exactly_the_fingerprints_within_its_radius(
    radius, n_blocks
):
    chance = np.random.default_rng(radius)
    stored = chance.integers(2**64, size=300, dtype=np.uint64)
    flips = [chance.permutation(64)[: radius + place % 3 - 1] for place in range(300)]
    asked = stored ^ np.array(
        [sum(1 << int(bit) for bit in bits) for bits in flips], np.uint64
    )
    groups = np.arange(300) % 2
    near = (np.bitwise_count(asked[:, None] ^ stored) <= radius) & (groups == 1)
    found = HammingIndex(stored, groups, radius, n_blocks).search(asked, 1)
    assert near.sum() >= 100
    assert np.array_equal(found, np.nonzero(near))


@hypothesis_settings
@given(
    some.lists(
        some.none() | some.text("ab \n\0é") | some.text("a\0", min_size=60, max_size=70)
    )
)
def test_shingle_hashes_are_equal_exactly_if_their_words_are(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    hashes, offsets = Words.of(batch, non_whitespace_mask(batch.data)).shingles(3)
    expected = [
        [tuple(found[at : at + 3]) for at in range(max(len(found) - 2, bool(found)))]
        for found in map(words, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    flat = sum(expected, [])
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


@hypothesis_settings
@given(
    some.lists(some.integers(0, 50), min_size=1, max_size=8).filter(any),
    some.integers(0, 80),
)
def test_seats_go_to_the_highest_quotients(votes, house):
    quotients = sorted(
        (-Fraction(count, 2 * seat + 1), party)
        for party, count in enumerate(votes)
        for seat in range(house)
    )
    winners = [party for _, party in quotients[:house]]
    assert apportion_sainte_lague(votes, house) == list(
        map(winners.count, range(len(votes)))
    )


def test_what_exceeds_a_cap_is_shared_again_until_nothing_does():
    assert allocate_capped_shares(Fraction(100), [5, 2, 1, 0], [10, 55, 99, 7]) == [
        10,
        55,
        35,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 1], [3, 0]) == [3, 0]


def test_the_networks_gradients_agree_with_finite_differences():
    chance = np.random.default_rng(0)
    windows = chance.integers(40, size=(6, 12)).astype(np.uint8)
    labels = chance.integers(3, size=6)
    network = ByteNetwork(3, (2, 3), 4, 5, seed=1)
    names = "embedding", "filters", "filter_bias", "output", "output_bias"

    def loss() -> float:
        return -np.log(
            network.probabilities(windows)[np.arange(6), labels], dtype=float
        ).mean()

    for name, gradient in zip(names, network.gradients(windows, labels), strict=True):
        weights = getattr(network, name).reshape(-1)
        steepest = np.abs(gradient).argmax()
        before, original = loss(), weights[steepest]
        weights[steepest] += 0.002
        assert (loss() - before) / 0.002 == pytest.approx(
            gradient.flat[steepest], rel=0.05
        )
        weights[steepest] = original
