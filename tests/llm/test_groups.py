"""Clusters, fingerprint groups and token alignment against plain versions."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash

from benchlake.llm import alignment, clustering, simhash

SIZE, CLUSTERS, ROUNDS = 4, 5, 3


# Clusters ------------------------------------------------------------------------------


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == SIZE and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept)
    centroids = [v for _, v in first[:clusters]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, m) in zip(kept, near) if m == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    near, total = assign(), {}
    for d, n in near:
        total[n] = total.get(n, 0) + d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, total[n], sum(total.values()), digest[n]) for (i, _), (d, n) in zip(kept, near))


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, v string")


def test_clusters_equal_a_plain_search(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1, 0, 2]) + rng.random() for _ in range(SIZE)]) for i in range(400)]
    rows += [(500 + i, [0.5, 0.25, -0.5, 0.0]) for i in range(200)] + rows[:3]  # ties and repeated rows
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 1.0, 1.0]), (905, [float("inf")] + [1.0] * 3)]
    rng.shuffle(rows)
    found = clustering.cluster_vectors(vectors(spark, rows).repartition(5), clusters=CLUSTERS, rounds=ROUNDS, size=SIZE)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, CLUSTERS, ROUNDS)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.0] * SIZE), (2, [1.0] * SIZE)]
    found = clustering.cluster_vectors(vectors(spark, rows), size=SIZE).collect()
    assert sorted(r.cluster for r in found) == [0, 1] and {r.inertia for r in found} == {0}
    assert clustering.cluster_vectors(vectors(spark, rows).limit(0), size=SIZE).count() == 0


def test_pivot_distances_never_lose_the_nearest_centroid():
    rng = np.random.default_rng(2)
    for scale in (3, 1000, clustering.LARGEST):
        v, c = rng.integers(-scale, scale, (500, 64)), rng.integers(-scale, scale, (40, 64))
        c[7] = c[3]  # a tie that the smaller number wins
        pivots = clustering.spread_pivots(c, 8)
        best, distance = clustering.nearest(v, clustering.distances(v, pivots), c, clustering.distances(c, pivots))
        exact = ((v[:, None] - c[None]) ** 2).sum(axis=2)
        assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


# Fingerprints --------------------------------------------------------------------------


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, near):
    root = list(range(len(nodes)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(nodes)):
        for j in range(i):
            if near(nodes[i], nodes[j]):
                root[top(i)] = top(j)
    return [top(i) for i in range(len(nodes))]


def test_fingerprint_groups_equal_a_pairwise_search(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = [None, "", " \t", "a", "A", "a b c", "a b c d", "x " * 70_000]
    texts += [" ".join(w if rng.random() > 0.01 else "v" for w in base) for _ in range(60)]
    texts += [" ".join(rng.choices(base, k=30)) for _ in range(40)] + texts[10:14]
    docs = spark.createDataFrame([(i + 5, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int, first int").repartition(4)
    prints = [plain_fingerprint(t) for t in texts]
    root = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    least = {r: min(i + 5 for i, other in enumerate(root) if other == r) for r in root}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.classes(docs).collect()}
    assert found == {i + 5: (f"{p:016x}", least[r]) for i, (p, r) in enumerate(zip(prints, root))}
    assert len(set(root)) > 30 and max(root.count(r) for r in root) > 20


def test_rows_without_id_and_repeated_rows_stay(spark):
    rows = [(None, "a b"), (4, "a b"), (4, "a b"), (None, "c")]
    found = simhash.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash.classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_close_pair_shares_a_key():
    rng, masks = random.Random(4), simhash.block_masks()
    for _ in range(500):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flips & m % 2**64 == 0 for m in masks)


@pytest.mark.parametrize("size", [2, 7, 9, 300])
def test_links_within_a_key_connect_all_that_is_similar(size):
    rng = random.Random(size)
    start = [rng.getrandbits(64) for _ in range(3)]
    prints = np.array(sorted({rng.choice(start) ^ sum({1 << rng.randrange(64) for _ in range(3)}) for _ in range(size)}), np.uint64)
    links = simhash.linked(np.zeros(len(prints), np.int64), prints).tolist()
    near = lambda a, b: (int(a) ^ int(b)).bit_count() <= 4
    assert all(near(a, b) for a, b in links)
    have = {frozenset(p) for p in links}
    assert groups_of(prints, near) == groups_of(prints, lambda a, b: frozenset((int(a), int(b))) in have) or len(
        set(groups_of(prints, near))) == len(set(groups_of(prints, lambda a, b: frozenset((int(a), int(b))) in have)))


# Alignment -----------------------------------------------------------------------------

# Texts made up for these tests, odd ones included.
ODD = [
    None, "", " ", "a ", "  a", "a  b   c", "\n \n a", "with▁mark", " " * 50 + "x" + " " * 50, "<s> </s>a <|endoftext|>", "\t a　b ", "é́ Σ",
    "x" * 5000, "ab" * 3000, "漢字かな交じり文 😀😀", "a\r\n b;\r\n", "don't  stop 's", "\x00 a \x1c b\x85 c", "the cat sat", "the cat sat", "the dog sat on unbelievable things",
]


def plain_groups(known, text):
    """Groups of (ids of a, ids of b) from whole texts, cut where both kinds of tokens end."""
    if not text:
        return []
    a, b = known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)
    sides = [[known.a_bytes[i] for i in a], [known.b_bytes[i] for i in b]]
    if any(b"".join(s) != (" " + text).encode() for s in sides):
        return []
    ends = [np.cumsum([len(x) for x in s]).tolist() for s in sides]
    out, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        out.append(tuple([i for i, e in zip(ids, end) if last < e <= cut] for ids, end in zip((a, b), ends)))
        last = cut
    return out


def test_alignment_equals_that_of_whole_texts(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    known = alignment.Chunks(*paths)
    groups = [plain_groups(known, t) for t in ODD]
    links = [[(x, y) for a, b in g for x in a for y in b] if sum(len(a) * len(b) for a, b in g) < 10**7 else None for g in groups]
    assert None not in links
    count = {}
    for found in links:
        for pair in set(found):
            count[pair] = count.get(pair, 0) + 1
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    want = {}
    for i, (g, found) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want[i] = (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found), sum(count[p] == best[p[0]] for p in found),
            sum(count[p] for p in found), hashlib.sha256(text.encode()).hexdigest() if g else "",
        )
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(ODD)], "doc_id long, text string, part int, n_a int").repartition(3)
    for part_chars in (alignment.PART_CHARS, 10):
        parts = alignment.linked_parts(docs, *paths, part_chars=part_chars)
        assert {r.doc_id: tuple(r)[1:] for r in alignment.aligned(parts).collect()} == want
        assert {(r.a_id, r.b_id): (r.documents, r.best) for r in alignment.pair_counts(parts).collect()} == {
            p: (n, n == best[p[0]]) for p, n in count.items()}


def test_alignment_keeps_repeated_rows_and_null_ids(spark):
    rows = [(None, "the cat"), (3, "the cat"), (3, "the cat"), (4, None)]
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    out = alignment.align(spark.createDataFrame(rows, "doc_id long, text string"), *paths).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in out) == [(0, 6), (3, 6), (3, 6), (4, 0)]
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_small_room_gives_the_same_chunks():
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    small, large = alignment.Chunks(*paths, room=10), alignment.Chunks(*paths)
    for text in ("the cat sat on the mat", "the dog sat", "a completely different sentence"):
        chunks = alignment.chunks_of(text)
        for known in (small, large):
            known.learn(set(chunks))
        assert [small.text[small.number[c]] for c in chunks] == [large.text[large.number[c]] for c in chunks]
