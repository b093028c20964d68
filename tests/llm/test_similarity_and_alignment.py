"""Near-duplicates, hard negatives and token alignment against brute force, on rows made up for the tests."""

import bisect
import hashlib
import json
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lintab.llm import hard_negatives, minhash, token_alignment

DOCS = "doc_id long, text string, n_shingles string, set_id double, component_id string, n_a string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    """Documents with further columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", 0.5, "y", "z") for i, t in rows], DOCS)


ODD = [(None, None), (None, "Some words without an id here"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"),
       (6, prose(1, 30_000)), (7, "same words here"), (7, "same words here"), (8, "a " * 500), (9, "é" * 50 + " ünï \x00"),
       (10, "ab <|endoftext|> ▁ ﻿x  y"), (11, " " * 20_000 + "z")]


def components(rows, n, percent):
    """Sizes and smallest linked ids, from all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    low = [i for i, _ in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= percent * len(x | y):
                    low[a] = low[b] = min(low[a], low[b])
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, low))


@pytest.mark.parametrize("n,percent", [(4, 80), (2, 90)])
def test_near_duplicates_equal_brute_force(spark, n, percent):
    rows, rng = [], random.Random(n)
    for g in range(15):
        words = prose(g, rng.randint(3, 150)).split()
        for _ in range(rng.randint(1, 8)):  # copies that drift away from the first
            words = list(words)
            for _ in range(max(1, len(words) // 70)):
                words[rng.randrange(len(words))] = "new%d" % rng.randrange(10 ** 6)
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, rows[5][1].upper()) for i in range(30)]
    got = minhash.near_duplicates(table(spark, rows), n, percent).collect()
    assert sorted(map(tuple, got)) == components(rows, n, percent)


def test_near_duplicates_of_odd_rows(spark):
    got = minhash.near_duplicates(table(spark, ODD)).collect()
    assert len(got) == len(ODD)
    named = sorted((tuple(r) for r in got if r[0] is not None))
    assert named == components([r for r in ODD if r[0] is not None], 5, 80)
    assert minhash.near_duplicates(table(spark, ODD).limit(0)).count() == 0


def test_sketches_estimate_the_similarity():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 1 << 63, 3000, np.uint64) * np.uint64(2))
    for size in (20, 200, 2000):
        near = [np.mean(minhash.sketch(np.sort(p[:size])) == minhash.sketch(np.sort(p[size // 9:size + size // 9])))
                for p in (rng.permutation(pool) for _ in range(40))]
        assert abs(np.mean(near) - (size - size // 9) / (size + size // 9)) < 0.05


def negatives(rows, anchors, k=5, m=3):
    """All scores of every anchor, sorted."""
    out = []
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [s for s in scores if rows[s[1]][0] == label][:k]:
            fits = [(s, i) for s, i in scores if rows[i][0] != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, r + 1, i, -p, -s) for r, (s, i) in enumerate(fits[:m])]
    return sorted(out)


@pytest.mark.parametrize("tree_rows", [25_000, 90])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    data = [(i, int(rng.integers(4)), [float(x) for x in np.round(centres[i % 6] + rng.normal(size=12) / 3, 1)]) for i in range(600)]
    data += [(600 + i, 1, data[50][2]) for i in range(40)]  # ties
    extra = [(None, 1, [1.0]), (900, None, [1.0]), (901, 2, None), (902, 2, [1.0, None]), (903, 2, [float("nan")]), (904, 2, [float("inf")]), (905, 1, [])]
    table = spark.createDataFrame([(*r, "x") for r in data + extra], "vec_id long, label int, embedding array<float>, rank string")
    rows = hard_negatives.scaled_vectors(table)
    plain = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in data}
    got = hard_negatives.mined_negatives(rows, rows.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == negatives(plain, range(0, 640, 50))
    assert hard_negatives.mined_negatives(rows.limit(0), rows.limit(0)).count() == 0


def test_alignment_equals_brute_force(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        spec = json.load(file)
    spec["added_tokens"] = []  # their strings are plain text
    a_model = Tokenizer.from_str(json.dumps(spec))
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment._byte_letters()
    rows = ODD + [(20 + i, prose(i, 60) + f" naïve 東京 {i}, l'été… \n\n  x{'!' * i}") for i in range(12)]

    def tokens(text):
        a = a_model.encode(" " + text, add_special_tokens=False)
        b = b_model.encode(text)
        pieces = [b_model.id_to_piece(i) for i in b]
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        same = b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()
        return (list(zip(a.ids, a_bytes)), list(zip(b, b_bytes))) if same else ([], [])

    def spans(tokens):
        end, out = 0, []
        for i, t in tokens:
            out.append((i, end, end + len(t)))
            end += len(t)
        return out

    found, holders = [], Counter()
    for doc_id, text in rows:
        a, b = map(spans, tokens(text) if text else ([], []))
        links, start = [], 0
        for i, low, high in a:
            while start < len(b) and b[start][2] <= low:
                start += 1
            for j, lo, hi in b[start:]:
                if lo >= high:
                    break
                links.append((i, j))
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        parts = [([], []) for _ in ends]
        for side, spanned in enumerate((a, b)):
            for i, _, high in spanned:
                parts[bisect.bisect_left(ends, high)][side].append(str(i))
        groups = ["|".join(map(",".join, part)) for part in parts]
        found.append((doc_id, len(a), len(b), groups, links))
        holders.update(set(links))
    most = defaultdict(int)
    for (i, _), count in holders.items():
        most[i] = max(most[i], count)
    want = [(d, a, b, len(g), len(ls), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "",
             sum(holders[x] == most[x[0]] for x in ls), sum(holders[x] for x in ls)) for d, a, b, g, ls in found]
    got = token_alignment.aligned_tokens(table(spark, rows))
    key = lambda r: (str(r[0]), r[1:])
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted((tuple(r) for r in got.select(*columns).collect()), key=key) == sorted(want, key=key)
    assert token_alignment.aligned_tokens(table(spark, rows).limit(0)).count() == 0


def test_alignment_of_random_cuts():
    rng = random.Random(2)
    for _ in range(300):
        size = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(1, size)), size}) for _ in range(2))
        links = [(i, j) for i in range(len(a)) for j in range(len(b)) if max((a[i - 1] if i else 0), (b[j - 1] if j else 0)) < min(a[i], b[j])]
        ends = sorted(set(a) & set(b))
        x, y, a_stops, b_stops = (v.tolist() for v in token_alignment.align(np.array(a), np.array(b)))
        assert sorted(zip(x, y)) == links
        assert (a_stops, b_stops) == ([a.index(e) + 1 for e in ends], [b.index(e) + 1 for e in ends])
