"""SimHash fingerprints and their groups against all pairs. The texts are made up for the test."""

import random
import re

import numpy as np
import xxhash

from fieldhouse.llm.fingerprints import alike, close_links, fingerprint, similar_texts
from fieldhouse.llm.jobs import prepare_workers


def by_letter(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest id that chains of close fingerprints lead to."""
    least = {i: i for i in prints}
    while True:
        now = {i: min(least[j] for j, q in prints.items() if (p ^ q).bit_count() <= 4) for i, p in prints.items()}
        if now == least:
            return least
        least = now


def test_fingerprints():
    texts = [None, "", " \t\n", "one", "One TWO three", "a b c d", "É é x\x1fy ÀB", "a b c d e f g " * 20000, "\x0b\x0ca\rb\x85c d e"]
    assert [fingerprint(t) % 2**64 for t in texts] == [by_letter(t) for t in texts]


def test_groups_equal_all_pairs(spark):
    prepare_workers(spark)
    pick = random.Random(4)
    words = [f"w{n}" for n in range(300)]
    texts = [" ".join(pick.choices(words, k=120)) for _ in range(60)]
    for _ in range(240):  # copies of copies with a word changed
        copy = pick.choice(texts).split()
        copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
    texts += [None, "", " ", "few words", "Few  words", *texts[:1] * 200]
    rows = [(n, t, "x", "y") for n, t in enumerate(texts)]
    pick.shuffle(rows)
    found = similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string, id string, print string"))
    prints = {n: by_letter(t) for n, t in enumerate(texts)}
    assert {r[0]: (int(r[1], 16), r[2]) for r in found.collect()} == {n: (prints[n], g) for n, g in groups(prints).items()}
    assert len(set(groups(prints).values())) < 300
    assert similar_texts(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_no_close_pair_is_skipped(spark):
    """Fingerprints at every distance, in tiles on either side, the highest bit included."""
    prepare_workers(spark)
    pick = random.Random(6)
    links = set()
    prints = set()
    for _ in range(400):
        one = pick.getrandbits(64)
        apart = pick.sample(range(64), pick.randint(1, 7))
        other = one ^ sum(1 << bit for bit in apart)
        prints |= {one, other}
        if len(apart) <= 4:
            links.add(frozenset((one, other)))
    signed = np.array(sorted(prints), np.uint64).view(np.int64)
    found = close_links(spark.createDataFrame([(int(p),) for p in signed], "print bigint")).collect()
    assert {frozenset((r.a % 2**64, r.b % 2**64)) for r in found} == links
    a, b = alike(signed, signed, 4)
    assert {frozenset((int(x) % 2**64, int(y) % 2**64)) for x, y in zip(a, b)} == links
