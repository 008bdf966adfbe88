"""The corpus operators against plain versions that follow the definitions step by step.

All texts, votes and fingerprints are made up by the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from leadflow.llm import chat, fingerprints, language, packing, quality, simhash


def prose(r: random.Random, n: int, letters: str = "aeioulnrst") -> str:
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(1, 6))) for _ in range(n))


# --- piecewise fingerprints ---

def cut_level(window: bytes) -> int:
    """Trailing zero bits of the mixed sum over the last seven bytes."""
    h = sum(b * pow(0x2C1B3C6D, k + 1, 1 << 32) for k, b in enumerate(window)) % (1 << 32)
    h ^= h >> 15
    h = h * 0x85EBCA6B % (1 << 32)
    h ^= h >> 13
    return (h & -h).bit_length() - 1 if h else 32


def plain_pieces(data: bytes, level: int) -> list[bytes]:
    padded, pieces, start = bytes(6) + data, [], 0
    for end in range(1, len(data) + 1):
        if cut_level(padded[end - 1:end + 6]) >= level or end == len(data):
            pieces.append(data[start:end])
            start = end
    return pieces


def test_fingerprint_digits_depend_on_nothing_but_the_piece():
    r = random.Random(5)
    shared, digits = prose(r, 150), {}
    for text in (shared, prose(r, 40) + shared, shared + "é漢" + prose(r, 400), "x", prose(r, 3000)):
        first, *parts = fingerprints.fingerprint(text).split(":")
        for level, part in enumerate(parts, int(first)):
            pieces = plain_pieces(text.encode(), level)
            assert len(part) == 2 * len(pieces)
            for k, piece in enumerate(pieces):
                assert digits.setdefault(piece, part[2 * k:2 * k + 2]) == part[2 * k:2 * k + 2]
        assert int(first) == fingerprints.SMALLEST or len(plain_pieces(text.encode(), int(first) - 1)) > fingerprints.MOST_CUTS
    assert len(set(digits.values())) > min(len(digits), 4096) / 3


def edits(a: list[str], b: list[str]) -> int:
    """Fewest insertions and deletions that turn one list into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(above[j - 1] if x == y else 1 + min(above[j], row[-1]))
    return row[-1]


def test_likeness_is_the_edit_distance_of_pieces():
    r = random.Random(6)
    for _ in range(300):
        a, b = (["".join(r.choice("AB") for _ in range(2)) for _ in range(r.randint(1, 90))] for _ in range(2))
        want = 1 - edits(a, b) / (len(a) + len(b))
        assert fingerprints.likeness(f"3:{''.join(a)}::", f"3:{''.join(b)}::") == pytest.approx(want)
        assert fingerprints.likeness(f"3::{''.join(a)}:", f"4:{''.join(b)}::") == pytest.approx(want)


# --- SimHash ---

def test_simhash_equals_a_count_of_each_bit():
    r = random.Random(7)
    for n in [0, 1, 2, 3, 4, 5, 50, 51]:
        text = prose(r, n).title() + "\t É"[: 2 * (n % 2)]
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) == want


# --- packing ---

def test_each_piece_goes_to_the_tightest_sequence_that_may_hold_it():
    r = random.Random(8)
    for _ in range(60):
        pieces = sorted(((r.randint(1, 100), 1 << r.randint(0, 9) if r.random() < 0.8 else 0,
                          1 << r.randint(0, 30) if r.random() < 0.5 else 0) for _ in range(200)), reverse=True)
        open_ones: list[list] = []
        for (size, source, cluster), (k, offset) in zip(pieces, packing.best_fit(pieces, 100)):
            fits = [(100 - used, j) for j, (used, sources, clusters) in enumerate(open_ones)
                    if used + size <= 100 and not (source and source in sources) and not (cluster and cluster in clusters)]
            want = min(fits)[1] if fits else len(open_ones)
            if not fits:
                open_ones.append([0, set(), set()])
            assert (k, offset) == (want, open_ones[want][0])
            open_ones[want][0] += size
            open_ones[want][1].add(source)
            open_ones[want][2].add(cluster)


# --- chat roles ---

def test_decoded_roles_are_the_likeliest_of_all_paths():
    rng = np.random.default_rng(9)
    logs = lambda *shape: np.log(rng.dirichlet(np.ones(shape[-1]), shape[:-1] or None))
    for _ in range(20):
        model = chat.SpeakerModel(logs(chat.STATES), logs(chat.STATES, chat.STATES), logs(chat.STATES, chat.SYMBOLS))
        seen = rng.integers(0, chat.SYMBOLS, rng.integers(1, 6)).tolist()

        def chance(path):
            steps = sum(model.then[a, b] for a, b in itertools.pairwise(path))
            return model.first[path[0]] + steps + sum(model.shows[s, x] for s, x in zip(path, seen))

        best = max(itertools.product(range(chat.STATES), repeat=len(seen)), key=chance)
        assert chance(model.decode(seen)) == pytest.approx(chance(best))


# --- language models ---

class PlainKneserNey:
    """Interpolated Kneser-Ney over strings, for one language; ``letters`` are those of all languages."""

    def __init__(self, text: str, letters: int):
        padded = f"   {text} "
        self.letters, self.counts = letters, {4: Counter(padded[k:k + 4] for k in range(len(padded) - 3))}
        for size in (3, 2, 1):
            longer = {s[-size - 1:] for s in self.counts[4]}
            self.counts[size] = Counter(s[1:] for s in longer)

    def probability(self, s: str) -> float:
        if not s:
            return 1 / (self.letters + 1)
        counts = self.counts[len(s)]
        ones, twos = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount = min(0.95, max(0.1, max(1, ones) / (max(1, ones) + 2 * twos)))
        after = [n for t, n in counts.items() if t[:-1] == s[:-1]]
        below = self.probability(s[1:])
        if not after:
            return below
        return max(counts[s] - discount, 0) / sum(after) + discount * len(after) / sum(after) * below


def test_letter_probabilities_equal_plain_kneser_ney():
    r = random.Random(10)
    texts = {"aa": prose(r, 150, "abcde"), "bb": prose(r, 90, "cdefgh")}
    models = language.LanguageModels.fit({
        k: np.unique(language._sequences(language.letters(t)), return_counts=True) for k, t in texts.items()})
    alphabet = sorted(set("".join(texts.values())))
    plain = [PlainKneserNey(texts[k], len(alphabet)) for k in models.languages]
    key = lambda s: sum(ord(c) << 16 * k for k, c in enumerate(reversed(s)))
    for _ in range(60):
        context = "".join(r.choice(" abcdefghz") for _ in range(3))
        sequences = [context + c for c in [*alphabet, "q"]]  # the last one stands for all letters never seen
        got = np.exp(models.log_probabilities(np.array([key(s) for s in sequences], np.uint64)))
        want = [[p.probability(s) for p in plain] for s in sequences]
        np.testing.assert_allclose(got, want, rtol=1e-3)
        np.testing.assert_allclose(got.sum(0), 1, rtol=1e-3)


def test_signs_and_accents_stay_in_their_words():
    text = lambda codes: "".join(map(chr, codes))
    assert text(language.letters("हिन्दी में, 12 Ve\u0301lo!")) == " हिन्दी में ve\u0301lo "
    for none in ("", " 12 !", "\u0301 \u093f", "१२"):
        assert not len(language.letters(none))
    assert len(language.letters(chr(0x30000))) == 3


# --- quality rules ---

def test_rule_accuracies_are_recovered_from_votes_alone(spark):
    r = random.Random(11)
    # By rule: the chance of a good, no and bad vote for good texts, and for bad ones.
    truth = {"a": ((0.7, 0.25, 0.05), (0.1, 0.2, 0.7)), "b": ((0.5, 0.45, 0.05), (0.1, 0.4, 0.5)),
             "c": ((0.8, 0.1, 0.1), (0.2, 0.1, 0.7)), "d": ((0.6, 0.38, 0.02), (0.05, 0.35, 0.6))}
    kinds = [r.random() < 0.7 for _ in range(20_000)]
    rows = [(good, *(r.choices(quality.VOTES, rates[0 if good else 1])[0] for rates in truth.values())) for good in kinds]
    votes = spark.createDataFrame(rows, "good boolean, a int, b int, c int, d int")
    model = quality.fit_rule_model(votes, list(truth))
    assert model.good == pytest.approx(0.7, abs=0.03)
    for name, rates in truth.items():
        for k, vote in enumerate(quality.VOTES):
            assert model.rates[name][vote] == pytest.approx((rates[0][k], rates[1][k]), abs=0.05)

    def posterior(row):
        odds = math.log(model.good / (1 - model.good)) + sum(
            math.log(model.rates[n][row[n]][0] / model.rates[n][row[n]][1]) for n in truth)
        return 1 / (1 + math.exp(-odds))

    judged = votes.select("*", model.posterior().alias("p")).distinct().collect()
    assert all(row["p"] == pytest.approx(posterior(row)) for row in judged)
