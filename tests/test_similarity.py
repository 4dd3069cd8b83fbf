"""Near-duplicate hash groups against a brute-force union-find over all pairs."""

from __future__ import annotations

import collections

import pytest
from imagelake.operators import similarity as sim
from imagelake.plans import files


def _brute_groups(per_hash_class: dict[tuple[int, str], int], max_bits: int) -> set[tuple]:
    """The expected rows, by comparing every pair of distinct hashes."""
    distinct = sorted({h for h, _ in per_hash_class})
    parent = {h: h for h in distinct}

    def root(h):
        while parent[h] != h:
            h = parent[h]
        return h

    linked = set()
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                linked.update((a, b))
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(set)
    for h in linked:
        members[root(h)].add(h)
    rows = set()
    for group, hs in members.items():
        per_class = collections.Counter()
        for (h, label), n in per_hash_class.items():
            if h in hs:
                per_class[label] += n
        total = sum(per_class.values())
        for label, n in per_class.items():
            rows.add((group, label, n, len(hs), total, len(per_class)))
    return rows


def _rows(df) -> list[tuple]:
    return [(r.group_hash, r.label_str, r.files, r.hashes, r.group_files, r.classes) for r in df.collect()]


def test_flip_masks_count_every_way_to_flip_bits():
    assert len(sim.flip_masks(0)) == 1
    assert len(sim.flip_masks(1)) == 65 and len(set(sim.flip_masks(1))) == 65
    assert len(set(sim.flip_masks(2))) == 1 + 64 + 64 * 63 // 2
    assert min(sim.flip_masks(1)) == -(2**63)


@pytest.mark.parametrize("radius", [1, 2])
def test_groups_on_hand_built_hashes_equal_brute_force(spark, radius):
    top = -(2**63)
    rows = [
        (0, "a"), (0, "a"), (3, "b"), (15, "a"), (63, "c"),       # a chain 0 - 3 - 15 - 63, each step two bits
        (top, "a"), (top | 1, "b"), (top | 1, "b"),              # the sign bit set, one bit apart
        (0x00FF00FF00FF00FF, "a"), (0x00FF00FF00FF00F8, "c"),    # three bits apart
        (0x0F0F0F0F0F0F0F0F, "b"),                               # far from everything
        (None, "a"), (5, ""), (5, ""),                           # no hash, and no class
        (-1, "d"), (-1, "d"), (-2, "e"),                         # all ones and one bit off
    ]
    keyed = spark.createDataFrame(rows, "pixel_hash long, label_str string")
    counts = collections.Counter((h, label) for h, label in rows if h is not None and label != "")
    want = _brute_groups(counts, 2 * radius)
    got = _rows(sim.near_duplicate_groups(keyed, "pixel_hash", radius=radius))
    assert len(got) == len(want) and set(got) == want


def test_exact_copies_alone_make_no_group(spark):
    keyed = spark.createDataFrame([(7, "a")] * 5 + [(7, "b")], "pixel_hash long, label_str string")
    assert sim.near_duplicate_groups(keyed, "pixel_hash").count() == 0
