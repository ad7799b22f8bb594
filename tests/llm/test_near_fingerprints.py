"""SimHash classes against a plain version, on texts made up for the test."""

import random
import re

import numpy as np
import xxhash

from refinery.llm.components import components
from refinery.llm.near_fingerprints import bit_planes, group_near_copies, near_links, within


def plain_simhash(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_documents_against_a_plain_version(spark):
    draw = random.Random(5)
    vocabulary = [f"Wort{i}É" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a\x85b c", "A b  C\td"]
    for _ in range(6):
        words = draw.choices(vocabulary, k=300)
        texts += [" ".join(words)] * 3
        for _ in range(12):
            words = [*words]
            words[draw.randrange(300)] = "edit"
            texts.append(" ".join(words))
    rows = [(i * 3 % 101, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in group_near_copies(docs).collect()}
    prints = {i: plain_simhash(t) for i, t, *_ in rows}
    classes = plain_classes(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert found == {i: (prints[i], classes[i]) for i in prints}
    assert len({*classes.values()}) < len(rows) - 20


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "other words here")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in group_near_copies(docs).collect()), key=str)
    assert found == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert group_near_copies(docs.where("false")).count() == 0


def test_bit_sliced_distances():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 2**64, 200, dtype=np.uint64)
    for i in range(1, 200, 2):
        for b in draw.integers(0, 64, draw.integers(0, 9)):
            values[i] = values[i - 1] ^ np.uint64(1 << int(b)) if b % 3 else values[i]
    planes = bit_planes(values)
    for radius in (0, 1, 2, 3, 5):
        for by in (1, 2, 64, 65, 130):
            near = within(planes, by, radius, np.full(planes.shape[1], 2**64 - 1, np.uint64))
            bits = np.unpackbits(near.view(np.uint8), bitorder="little")[: 200 - by]
            assert bits.tolist() == [int(a ^ b).bit_count() <= radius for a, b in zip(values, values[by:])]


def test_large_groups_are_linked_whole():
    values = np.array([1 << i for i in range(40)] + [2**63 + 2**62 + 2**61], np.uint64)
    a, b = near_links(np.zeros(41, np.int64), values, 2)
    assert {*a.tolist()} == {1 << i for i in range(1, 40)} and {*b.tolist()} == {1}


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (200, 200), (102, 100)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {n: r for n, r in found.items() if n != r} == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}
