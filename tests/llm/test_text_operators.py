"""Text operators against brute force, on small texts made up for the tests."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lintab.llm import (chunks, decontamination, language_model, ngram_join, packing, passage_quality,
                        quality_rules, suffixes, texts, token_rollup, toxicity)
from lintab.llm.boosting import BoostedTrees
from lintab.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, n_tokens string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    """Documents with further columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1.0, "x") for i, t in rows], DOCS)


ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(1, 30_000)), (6, "same words here"),
       (6, "same words here"), (7, "é" * 50 + " \x00 ünï"), (8, "a " * 500)]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(1, 9)] + [(None, 1, 1), (3, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd, labels):
    bench = spark.createDataFrame([(1, prose(1, 30)), (2, None), (None, "x" * 80), (3, "")], "item_id long, text string")
    runs = {
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels), ["doc_id"]),
        "rules": lambda d: quality_rules.judge(d, labels),
        "attention": lambda d: passage_quality.score_quality(d, labels),
        "components": lambda d: ngram_join.similar_components(d),
        "model": lambda d: language_model.score_texts(d, d),
    }
    for name, run in runs.items():
        assert run(odd).count() == len(ODD), name
        assert run(odd.limit(0)).count() == 0, name
    others = [lambda d: decontamination.benchmark_leaks(d, bench), chunks.repeated_passages, suffixes.matched_passages,
              packing.pack_documents]
    for run in others:
        run(odd).collect()
        assert run(odd.limit(0)).count() == 0
    assert {r[0] for r in decontamination.benchmark_leaks(odd, bench).collect()} == {5}
    for run in (ngram_join.one_of_each, chunks.without_passages, lambda d: decontamination.without_leaks(d, bench)):
        assert run(odd).columns == odd.columns and run(odd.limit(0)).count() == 0


def test_components_equal_brute_force(spark):
    rows, rng = [], random.Random(4)
    for g in range(12):
        words = prose(g, rng.randint(3, 120)).split()
        for _ in range(rng.randint(1, 9)):  # a chain of copies that drift away
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = "new%d" % rng.randrange(10 ** 6)
            rows.append((len(rows), " ".join(words)))
    sets = [{tuple(t.split()[k:k + 3]) for k in range(max(1, len(t.split()) - 2))} for _, t in rows]
    want = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    got = {r.doc_id: (r.n_ngrams, r.component_id) for r in ngram_join.similar_components(table(spark, rows)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, want))}


def test_search_finds_the_pairs_that_hubs_leave(spark):
    sets = [ngram_join.ngram_set(prose(1, 200).encode(), 3)] * 2 + [ngram_join.ngram_set(prose(2, 200).encode(), 3)]
    points = spark.createDataFrame([(i, bytearray(ngram_join.point(s).tobytes())) for i, s in enumerate(sets)], "set_id long, point binary")
    members = spark.createDataFrame([(5, i, i) for i in range(3)], "key long, set_id long, component long")
    assert [tuple(r) for r in ngram_join._searched(members, points, 90).collect()] == [(0, 1)]


def test_similar_sets_share_one_of_few_blocks():
    rng = np.random.default_rng(3)
    for size in (7, 60, 200, 431, 1500):
        for _ in range(20):
            grams = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            other = grams[rng.permutation(size)[:size - size // 5]]  # similarity of 0.8 or a little more
            keys = [ngram_join.block_keys(x, 80) for x in (grams, other)]
            assert len(np.intersect1d(*keys)) and (size < 60 or len(keys[0]) <= 2 * (size // 4 + 1))


def test_long_lists_of_copies_leave_texts_in_place(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "MOST_SENT", 4)
    docs = table(spark, [(i, prose(i % 9, 80)) for i in range(12)] + [(None, prose(1, 80)), (20, prose(20, 80)), (20, prose(20, 80))])
    assert sorted(r[0] for r in ngram_join.one_of_each(docs).collect() if r[0] is not None) == [*range(9), 20]
    most = ngram_join._only(docs, "doc_id", docs.where("doc_id > 2").select("doc_id"), docs.select("doc_id"))
    assert "BroadcastHashJoin" in most._jdf.queryExecution().executedPlan().toString()
    assert sorted(r[0] for r in most.collect()) == [*range(3, 12), 20, 20]


def test_components_in_one_task_equal_those_in_rounds(spark):
    rng = random.Random(4)
    links = [(rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(70)] + [(3, 3), (None, 5), (7, 8), (7, 8), (8, 7)]
    table = spark.createDataFrame(links, "a long, b long")
    once, rounds = (sorted(map(tuple, connected_components(table, most).collect())) for most in (1_000, 0))
    assert once == rounds and len(once) > 50
    assert connected_components(table.where("a > 1000")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_only_text_that_stands_together_earlier_is_cut(spark):
    parts = [prose(300 + i, 15) for i in range(40)]
    apart = [(0, f"{prose(1, 40)} {parts[0]} {prose(2, 40)}"), (1, f"{prose(3, 40)} {parts[1]} {prose(4, 40)}"),
             (2, f"{prose(5, 40)} {parts[0]} {parts[1]} {prose(6, 40)}")]
    assert chunks.repeated_passages(table(spark, apart)).count() == 0

    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(parts) for _ in range(60))) for i in range(60)]
    rows += [(i, rows[i - 60][1]) for i in range(60, 64)]

    def again(n):
        """Places (text, word) whose next n words occur before."""
        seen = {}
        return [(i, k) for i, text in rows for words in [text.split()] for k in range(len(words) - n + 1)
                if seen.setdefault(tuple(words[k:k + n]), (i, k)) != (i, k)]

    earlier = [set() for _ in rows]
    for i, k in again(25):
        earlier[i].update(range(k, k + 25))
    cut_words = [set() for _ in rows]
    for r in chunks.repeated_passages(table(spark, rows)).collect():
        text = rows[r.doc_id][1].encode()
        low = len(text[:r.start].split())
        assert len(text[r.start:r.start + r.length].split()) == r.n_words >= 25
        cut_words[r.doc_id].update(range(low, low + r.n_words))
    assert all(c <= e for c, e in zip(cut_words, earlier))
    assert all(len(c) > 890 for c in cut_words[60:])
    long = again(50)
    assert sum(not cut_words[i].isdisjoint(range(k, k + 50)) for i, k in long) > 0.97 * len(long) > 3_000


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(9, 80)
    rows = [(i, f"{prose(i + 50, 60)} {shared} {prose(i + 90, 60)}") for i in range(3)] + [(9, prose(200, 200))]
    docs = table(spark, rows)
    found = chunks.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(1, 0), (2, 0)}
    left = {r.doc_id: r for r in chunks.without_passages(docs).collect()}
    assert left[0].text == rows[0][1] and left[9].text == rows[3][1]
    assert len(left[1].text) < len(rows[1][1]) - len(shared) // 2 and left[1].n_chars == len(left[1].text)
    assert left[1].text.startswith(prose(51, 60)) and left[1].text.endswith(prose(91, 60))
    matched = suffixes.matched_passages(docs).collect()
    assert {i for r in matched for i in (r.doc_id, r.other_doc_id)} == {0, 1, 2}
    for r in matched:
        assert shared in dict(rows)[r.doc_id].encode()[r.start:r.start + r.length].decode()


def test_a_short_line_repeated_many_times_is_a_repeated_passage(spark):
    for line in ("again", "read more", "read more here"):
        rows = [(i, f"{prose(i + 50, 60)} {f'{line} ' * 40}{prose(i + 90, 60)}") for i in range(2)]
        found = {r.doc_id: r for r in chunks.repeated_passages(table(spark, rows)).collect()}
        for i, text in rows:
            start, length = found[i].start, found[i].length
            assert text[start:start + length].count(line) >= 33 and length <= 41 * (len(line) + 1)
        assert found[1].first_doc_id == 0


def test_documents_that_share_a_repeated_line_are_matched(spark):
    rows = [(i, f"{prose(i + 50, 60)} {'read more ' * 40}{prose(i + 90, 60)}") for i in range(2)]
    found = suffixes.matched_passages(table(spark, rows)).collect()
    assert any({r.doc_id, r.other_doc_id} == {0, 1} and r.n_words >= 80 for r in found)


def test_passages_that_start_like_many_others_are_matched(spark):
    start = prose(3, 14)  # more than the first bytes that decide which suffixes are compared
    rows = [(i, f"{prose(i + 50, 30)} {start} {prose(1_000 + i % 40, 60)} {prose(i + 900, 30)}") for i in range(80)]
    found = suffixes.matched_passages(table(spark, rows)).collect()
    assert {frozenset((r.doc_id, r.other_doc_id)) for r in found if r.n_words >= 70} == {frozenset((i, i + 40)) for i in range(40)}


def test_only_the_stretch_that_may_be_shared_is_compared():
    shared = prose(9, 80)
    texts = [f"{prose(i, 2_000)} {shared} {prose(i + 1, 2_000)}".encode() for i in (50, 60)]
    at = [suffixes.minimisers(t)[:-20] for t in texts]
    keys, before = zip(*(suffixes.sort_keys(t, a) for t, a in zip(texts, at)))
    place = {k[:suffixes.DIGEST]: i for i, k in enumerate(keys[1])}
    begin, end = (texts[0].index(shared.encode()) + x for x in (0, len(shared)))
    same = [(i, place[k[:suffixes.DIGEST]]) for i, k in enumerate(keys[0])
            if begin <= at[0][i] < end and k[:suffixes.DIGEST] in place]
    assert len(same) > 3
    for i, j in same:
        left, right = suffixes.shared_words([pa.array([keys[0][i]]), pa.array([keys[1][j]])],
                                            [pa.array(before[0][i:i + 1]), pa.array(before[1][j:j + 1])])
        start, stop = suffixes.stretch(texts[0], at[0][i:i + 1], left, right)
        assert start <= begin and end <= stop and stop - start < len(texts[0]) // 4


def test_repeated_words_keep_suffixes():
    for line in (b"again ", b"read more ", b"one two three four five six "):
        assert len(suffixes.minimisers(line * 40)) >= 38


def test_benchmark_items_are_found_with_edits(spark):
    items = [(i, prose(300 + i, 30)) for i in range(30)]
    edited = [(i, prose(i, 40) + " " + t[:60] + "x" + t[61:].upper() + " " + prose(i + 99, 40)) for i, t in items]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_leaks(table(spark, [*edited, (99, prose(999, 500))]), bench).collect()
    assert len({(r.doc_id, r.item_id) for r in got if r.doc_id == r.item_id}) >= 27
    assert all(r.doc_id == r.item_id and r.edits <= 1 for r in got)
    assert decontamination.edits_to(b"kitten", b"a sitting b") == 2


def test_no_benchmark_item_with_edits_to_a_tenth_is_missed():
    rng = random.Random(8)
    items = [(i, prose(700 + i, 200)[:48 + i].strip().encode()) for i in range(300)]
    assert all(decontamination.segments(n).step >= decontamination.SEGMENT for n in range(decontamination.SHORTEST, 5_000))
    docs = []
    for _, item in items:
        text = bytearray(item)
        for _ in range(int(decontamination.MOST_EDITS * len(item))):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice([b"", b"z", b"q"])
        docs.append(prose(rng.random(), 30).encode() + b" " + text + b" " + prose(rng.random(), 30).encode())
    found = decontamination.ItemIndex(items).find(docs)
    assert [[r[0] for r in rows] for rows in found] == [[i] for i, _ in items]


def test_short_benchmark_items_are_found_as_exact_copies(spark):
    bench = spark.createDataFrame([(1, "Who wrote  Faust?"), (2, prose(5, 20)[:47]), (3, "who wrote it"), (4, "faust? he")], "item_id long, text string")
    docs = table(spark, [(1, prose(1, 50) + "\nwho wrote\tfaust? " + prose(2, 9)), (2, prose(5, 20)[:47]), (3, "who wrote"), (4, None)])
    got = {(r.doc_id, r.item_id, r.start, r.edits) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got == {(1, 1, len(prose(1, 50)) + 1, 0), (2, 2, 0, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {3, 4}


def test_packing_keeps_every_token_once(spark):
    docs = table(spark, [(i, prose(i, (i * 37) % 900)) for i in range(60)] + [(70, prose(7, 4000)), (71, "<|endoftext|>  a\n\n b")])
    rows = packing.pack_documents(docs).collect()
    import os
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= 1.1 * sum(ends.values()) / 2048 + 1


def test_byte_probabilities_sum_to_one():
    packed, _ = language_model.contexts([prose(i % 5, 30).encode().split() for i in range(40)])
    parts = [np.unique(packed & language_model.mask(k + 1), return_counts=True) for k in range(language_model.ORDER + 1)]
    kept = [(k, x, n) for k, (xs, ns) in enumerate(parts) for x, n in zip(xs.tolist(), ns.tolist()) if n >= 9]
    trie = language_model.ContextTrie(*(np.array(c, np.int64) for c in zip(*kept)), len(packed))
    for context in packed[::97].tolist():
        after = np.array([(context << 8 | s) & int(language_model.mask(7)) for s in range(256)], np.uint64)
        assert abs((10 ** trie.score(after)).sum() - 1) < 1e-9


def test_scores_use_every_count_of_the_training_texts(spark):
    rows = [(i, prose(i, 5_000)) for i in range(60)]  # 1.6 MB, most contexts occur once
    packed, lengths = language_model.contexts([t.encode().split() for _, t in rows])
    parts = [np.unique(packed & language_model.mask(k + 1), return_counts=True) for k in range(language_model.ORDER + 1)]
    trie = language_model.ContextTrie(np.repeat(np.arange(len(parts)), [len(x) for x, _ in parts]),
                                      *(np.concatenate([p[i] for p in parts]) for i in (0, 1)), len(packed))
    rows += [(100, prose(500, 300)), (101, "Ünseen wörds 12345")]
    got = {r.doc_id: r.score for r in language_model.score_texts(table(spark, rows), table(spark, rows[:60])).collect()}
    for i, text in rows:
        want = trie.score(language_model.contexts([text.encode().lower().split()])[0]).sum()
        assert got[i] == pytest.approx(want, rel=1e-6)


def test_word_counts_and_plain_scores_equal_brute_force(spark):
    rows = [(i, prose(i % 7, 40 + i)) for i in range(30)] + [(30, None), (31, "  "), (32, "Ünseen  \t wörds THE the")]
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in rows}
    counts = Counter(w for i in range(31) for w in tokens[i])
    total = sum(counts.values())
    for r in language_model.score_texts(table(spark, rows), table(spark, rows[:31])).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(want, rel=1e-9)


def test_scoring_stores_no_list_of_unknown_words(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"{x:x}" for x in rng.integers(0, 1 << 24, 3_000))) for i in range(60)]  # made-up words
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.rglob("part-*"))
    language_model.score_texts(table(spark, rows), table(spark, [(0, prose(1, 1_000))])).collect()
    stored = sum(f.stat().st_size for f in set(folder.rglob("part-*")) - before)
    assert stored < sum(len(t) for _, t in rows) / 10


def test_scores_after_few_or_no_training_texts(spark):
    docs = table(spark, [(i, "few words") for i in range(20)])
    for r in language_model.score_texts(docs, docs.limit(0)).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, pytest.approx(0))
        assert r.score == pytest.approx(-10 * math.log10(256), rel=1e-6)
    for r in language_model.score_texts(docs, docs).collect():  # most parts of the model hold nothing
        assert (r.n_known, r.train_tokens) == (3, 60) and -10 < r.score < 0


def test_distinct_keys_come_in_order():
    for keys in ([], [0], [5, 0, 5, (1 << 64) - 1, 0]):
        assert language_model.distinct(np.array(keys, np.uint64)).tolist() == sorted(set(keys))


def test_repeated_words_equal_brute_force():
    words = (prose(1, 20) + " " + prose(2, 9) + " " + prose(1, 20) + " a" * 12).encode().split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    want = [any(windows.count(windows[k]) > 1 for k in range(max(0, i - 7), min(i + 1, len(windows)))) for i in range(len(words))]
    assert quality_rules.repeated_words(texts.word_hashes(words)).tolist() == want


def test_boosted_trees_learn_and_keep_to_their_signs():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(3000) < 0.1)).astype(float)
    trees = BoostedTrees(x, y, np.ones(3000), [-1, 0])
    assert ((trees.score(x) > 0) == (x[:, 0] < 0.5)).mean() > 0.97
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_rollup_counts_each_batch_once(spark, scratch):
    counts = spark.createDataFrame([(1, "a", "en", 5, "t"), (2, "a", "en", 7, "t"), (3, None, "de", None, "t")],
                                   "doc_id long, source string, lang string, n_tokens long, tokenizer string")
    path = f"{scratch}/rollup"
    for _ in range(2):
        token_rollup.commit(path, "first", token_rollup.inserted(counts))
    one = counts.where("doc_id = 1")
    token_rollup.commit(path, "second", token_rollup.revised(one, one.withColumn("n_tokens", F.lit(50).cast("long"))))
    token_rollup.commit(path, "third", token_rollup.deleted(counts.where("doc_id = 3")))
    assert [tuple(r) for r in token_rollup.totals(spark, path).collect()] == [("a", "en", "t", 2, 57)]
    token_rollup.commit(path, "empty", token_rollup.inserted(counts.limit(0)))
    for _ in range(5):  # sent again with a row, the batch stays what it was
        token_rollup.commit(path, "empty", token_rollup.inserted(one))
    assert [tuple(r) for r in token_rollup.totals(spark, path).collect()] == [("a", "en", "t", 2, 57)]


def test_classifiers_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = passage_quality.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    toxic = toxicity.toxicity_scores(spark, sf001).join(labels, "doc_id").where("held_out")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.85


def test_suffixes_are_compared_with_the_one_sorted_before_over_all_ranges(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(900), rng.choice([b"often"] * 6 + [b"b", b"z%d" % (i % 40)])) for i in range(1_000)]
    rows += rows[:5]  # repeated rows
    want = sorted((h, r, a) for r, a, h in rows)
    want = {(*y[1:], *x[1:]) for x, y in zip(want, want[1:]) if x[0] == y[0] and x != y}
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for coalesce in ("false", "true"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        found = suffixes.neighbours(spark.createDataFrame(rows, "__row long, at long, head binary"))
        assert {tuple(r) for r in found.select("__row", "at", "__other", "there").collect()} == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
