"""The parts of the corpus operators that need no Spark, against plain versions."""

import os
import random
import zlib

import numpy as np
import pandas as pd

from benchlake.llm import fingerprints, language_model, near_dedup, packing, token_counts, toxicity

# Texts made up for these tests, odd ones included.
ODD = ["", " ", "a ", "  a", "a  b   c", "\n \n a", " ▁a▁▁b▁", " " * 50 + "x" + " " * 50, "<s> </s>a", "\t a　b ", "é́ <|endoftext|> Σ", "x" * 5000,
       "Don't 'sample x's I'LL 3.14a-b's '' 's'", "<|endoftext|>a <|ENDOFTEXT|>b", "A,b;C--d'vex \x1cq a\x1db", "ÄB, Σας' ²½ a_b@c.de"]


def test_sketches_agree_as_much_as_the_sets_are_alike():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1200).astype(np.uint64)
    a, b = near_dedup.sketch(pool[:1000], 2048), near_dedup.sketch(pool[200:], 2048)
    assert abs((a == b).mean() - 800 / 1200) < 0.06
    assert (near_dedup.sketch(pool[:1], 320) != np.iinfo(np.uint64).max).all()


def test_joined_sets_equal_a_pairwise_search():
    rng = random.Random(2)
    base = list(range(60))
    sets = [np.array(sorted(set(base) ^ {rng.randrange(80) for _ in range(rng.randrange(9))}), np.uint64) for _ in range(60)]

    def groups(links):
        root = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root

    pairs = []
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                pairs.append((i, j))
    links = near_dedup.joined(np.arange(len(sets)), sets)
    assert pairs and groups(links) == groups(pairs) and len(links) < len(sets)


def test_sequences_hold_every_id_once_without_padding():
    rng = random.Random(3)
    for lengths in ([], [1], [2047] * 5, [rng.randrange(1, 2048) for _ in range(500)]):
        seen = [set() for _ in lengths]
        for sequence in packing.arrange(lengths, 2048):
            total = sum(n for *_, n in sequence)
            assert total <= 2048 and total & (total - 1) == 0
            for item, start, n in sequence:
                part = set(range(start, start + n))
                assert n and not part & seen[item]
                seen[item] |= part
        assert [len(s) for s in seen] == lengths


def test_word_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encoder = packing.WordEncoder(path)
    for text in ODD:
        words = text.encode().split()
        encoder.learn(set(words))
        assert encoder.encode(words).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_piece_counts_equal_those_of_whole_texts():
    counts = token_counts.PieceCounts(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    for text in ODD:
        found = token_counts.pre_tokens(text)
        counts.learn(set(found))
        assert counts.total(found) == len(counts.pieces.encode(text)), text


def test_classifier_finds_held_out_toxic_texts():
    rng = random.Random(4)
    clean = lambda: [f"word{rng.randrange(300)}" for _ in range(40)]
    toxic = lambda: clean() + [rng.choice(["idiot", "moron"])]
    unlabelled = [toxic() if i % 10 == 0 else clean() for i in range(5000)]
    model = toxicity.fit([toxicity.text_features(" ".join(toxic())) for _ in range(500)], [toxicity.text_features(" ".join(t)) for t in unlabelled], 0.1)
    bad, good = (model.score([" ".join(make()) for _ in range(200)]) for make in (toxic, clean))
    assert (bad >= 0.5).mean() > 0.95 and (good >= 0.5).mean() < 0.02
    assert 0 <= model.score([None])[0] <= 1


def test_fingerprints_react_to_edits_in_proportion():
    rng = random.Random(5)
    words = lambda: " ".join(rng.choice(["the", "of", "and"]) + f" w{rng.randrange(999)} w{rng.randrange(999)}" for _ in range(200))
    known, a, b = fingerprints.WordHashes(), words(), words()
    marks = lambda t: fingerprints.signatures(t, known)
    assert fingerprints.likeness(marks(a), marks(a)) == 1
    assert 0.25 < fingerprints.likeness(marks(a), marks(a[: len(a) // 2] + b[: len(a) // 2])) < 0.42
    assert fingerprints.likeness(marks(a), marks(b)) < 0.02
    assert fingerprints.likeness(marks("")[:0], marks("x")) == 0


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(6).normal(size=(language_model.FEATURES, language_model.CLASSES))
    logs = language_model.class_logs(weights, np.arange(0, language_model.CONTEXTS, 997))
    assert np.allclose(np.exp(logs).sum(axis=1), 1)


def test_fingerprints_of_texts_with_few_common_words_react_in_proportion():
    known, words = fingerprints.WordHashes(), [f"w{i}" for i in range(128)]
    for place in (3, 60, 100):
        text = words[:place] + ["the"] + words[place:]
        a, b = (fingerprints.signatures(" ".join(t), known) for t in (text, text[:64] + [f"v{i}" for i in range(64)]))
        assert 0.25 < fingerprints.likeness(a, b) < 0.42
    assert len(fingerprints.signatures("the cat", known)) == 2 and not len(fingerprints.signatures(" . ", known))


def test_mixed_probabilities_sum_to_one():
    pair, apart, expected = np.array([3, 0, 1]), np.array([0, 2, 0]), np.array([0.5, 0.3, 0.2])
    for weight in language_model.WEIGHTS:
        assert np.isclose(language_model.mixed(expected, np.stack([pair, 0 * pair + 4, apart, 0 * pair + 2]), weight).sum(), 1)


def test_histories_stay_inside_their_text():
    kinds, starts = np.array([1, 40, 2, 0, 41, 0]), np.array([0, 4])
    parts = [(c // 1024, c // 32 % 32, c % 32) for c in language_model.histories(kinds, starts).tolist()]
    assert parts == [(0, 0, 0), (1, 1, 0), (40, 1, 0), (2, 2, 1), (0, 0, 0), (41, 0, 0)]


def test_pieces_checksum_is_of_little_endian_ids():
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0")


def test_packed_numbers_come_back():
    for numbers in ([], [0], [0, 0], [1, 255, 256], [2**62, 0, 3]):
        assert language_model.unpacked(language_model.packed(np.array(numbers, np.int64))).tolist() == numbers


def test_packed_counts_take_little_room():
    counts = np.random.default_rng(1).geometric(0.9, 100_000)  # 6,522 bytes by their entropy
    assert len(language_model.packed(counts)) < 2 * 6_522


def test_later_tasks_of_a_process_know_the_words_of_earlier_ones(monkeypatch):
    learnt, add = [], packing.WordEncoder._add
    monkeypatch.setattr(packing.WordEncoder, "_add", lambda self, words, found: (learnt.extend(words), add(self, words, found)))
    rows = pd.DataFrame({"doc_id": [1, 2], "text": ["qzvortle quibblewump-77", "snarfblat qzvortle"]})  # words made up for this test
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    first, again = (pd.concat(packing._rests(iter([rows]), path, 2048, 1)) for _ in range(2))
    assert first.equals(again) and learnt.count(b"qzvortle") == 1
