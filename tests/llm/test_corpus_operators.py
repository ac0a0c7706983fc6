"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on made-up rows."""

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelgrid.llm import (bpe, class_lm, langid, mixing, pivot_search, projection_dedup, quality, simhash, suffix_dedup,
                          token_files)
from fuelgrid.llm.common import tokenizer_file

ODD_TEXTS = [None, "", " \n", "a", "the cat sat on the mat", "The Cat sat on the mat", "the cat sat on the mat",
             "x" * 5000, "it's 12.5 ²½ ÉÀß 日本 🙂\tend  two\n\nlines <|endoftext|>", "la maison est grande et la porte est petite"]


def documents(spark, texts):
    """Documents with a column whose name clashes with one the operators use."""
    rows = [(i, t, "en" if i % 2 else None, ["b", None, "a"][i % 3], -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_simhash_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    base = [rng.choice(words) for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(400)] = rng.choice(words)
        texts.append(" ".join(copy))
    monkeypatch.setattr(simhash, "MAX_NODE", 15)  # large nodes are split
    rows = simhash.near_duplicate_groups(documents(spark, texts)).orderBy("id").collect()
    prints = [r.fp & (1 << 64) - 1 for r in rows]
    assert prints == [simhash.fingerprint(t.encode() if t else None) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert [r.component for r in rows] == roots(len(texts), near)


def test_repeated_passages_equal_counting_every_string(spark, monkeypatch):
    rng = random.Random(1)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = [noise(700) for _ in range(3)]
    texts = list(ODD_TEXTS) + ["a" * 399, "a" * 400, "ab" * 500, noise(600)]
    for i in range(30):
        texts.append(noise(300) + shared[i % 3][:rng.randint(380, 700)] + noise(100) + shared[(i + 1) % 3][rng.randint(0, 310):])
    raw = [(t or "").encode() for t in texts]
    counts = collections.Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    for most in (40_000, 5):  # sorted in tasks, and counted string by string
        monkeypatch.setattr(suffix_dedup, "MAX_STRETCHES", most)
        for row in suffix_dedup.remove_repeats(documents(spark, texts)).collect():
            text = raw[row.id]
            gone = np.zeros(len(text), bool)
            for i in range(len(text) - 399):
                if counts[text[i:i + 400]] > 1:
                    gone[i:i + 400] = True
            runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
            assert (row.n_removed, row.n_spans, bytes(row.kept)) == (gone.sum(), runs, bytes(np.frombuffer(text, np.uint8)[~gone]))


def test_byte_pair_encoding_equals_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.encode_and_decode(documents(spark, ODD_TEXTS), path).collect():
        ids = library.encode(ODD_TEXTS[row.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert bytes(row.text).decode() == library.decode(ids, skip_special_tokens=False)


def test_token_files_return_what_the_library_encodes(spark, tmp_dir):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(documents(spark, ODD_TEXTS), f"{tmp_dir}/tokens", path)
    start = 0
    for row in token_files.read_token_files(spark, f"{tmp_dir}/tokens").orderBy("doc_id").collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_damaged_token_segment_is_refused():
    ids = np.arange(70_000, dtype=np.uint32) % 999
    payload = bytearray(token_files.encode_segment(np.array([1]), np.array([len(ids)]), ids))
    assert (token_files.decode_segment(bytes(payload))[2] == ids).all()
    payload[len(payload) // 2] ^= 1  # deliberately corrupted for the test
    with pytest.raises(ValueError):
        token_files.decode_segment(bytes(payload))


def test_vector_search_and_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 16))
    vectors[200:260] = vectors[:60] + rng.standard_normal((60, 16)) * 0.05
    vectors[260:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.vstack((vectors, np.zeros((1, 16)))))
    ids = np.array([*range(300), 301])
    found = collections.defaultdict(list)
    for r in pivot_search.top_k(table).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        assert found[q] == [(ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    result = {r.id: r for r in projection_dedup.near_duplicate_vectors(table).collect()}
    expected = roots(300, list(zip(*np.nonzero(np.tril(near, -1)))))
    assert [result[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert [result[i].component for i in range(300)] == expected
    assert all(result[i].n_links == 0 and result[i].component == i for i in range(300, 304))


def test_links_of_a_family_larger_than_the_windows_are_all_counted(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal(16) + rng.standard_normal((1500, 16)) * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(projection_dedup.near_links, "__defaults__", (16,))  # at most 2 * 16 * 13 partners
    monkeypatch.setattr(projection_dedup, "SMALL_BLOCK", 400)
    result = {r.id: r for r in projection_dedup.near_duplicate_vectors(table).collect()}
    assert near.max() > 1000
    assert [result[i].n_links for i in range(1500)] == near.tolist()


def test_larger_tables_get_more_passes():
    for rows in (10 ** 3, 10 ** 5, 10 ** 7):
        agree = 1 - math.acos(0.9) / math.pi
        once = agree ** max(math.log2(rows / projection_dedup.WINDOW), 0)
        assert (1 - once) ** projection_dedup.passes_for(rows, 0.9) <= 0.001


def test_mix_meets_targets_and_repeats_nothing_more_than_twice(spark):
    texts = ODD_TEXTS + [" ".join(["word"] * (i % 700)) for i in range(600)]
    docs = documents(spark, texts)
    rows = mixing.taken_words(docs).orderBy("id").collect()
    assert rows == mixing.taken_words(docs.repartition(7)).orderBy("id").collect()
    assert all(r.taken <= 2 * r["size"] for r in rows) and len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    assert targets["a"] == 2 * next(r.source_size for r in rows if r.source == "a")
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) / target - 1) < 0.02
    mixed = mixing.mixed_documents(docs).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert mixed == sum(r.taken for r in rows)


def test_class_model_baseline_is_exact_and_model_is_better_on_held_out_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = class_lm.score_texts(docs, "doc_id % 5 != 0").collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in docs.select("doc_id", "text").collect()}
    counts = collections.Counter(w for i, t in texts.items() if i % 5 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in texts[r.id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == total
        assert r.n_known == sum(counts[w] > 0 for w in texts[r.id])
    held_out = [r for r in rows if not r.training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


@pytest.mark.parametrize("lexicon", [5, 200_000])
def test_class_model_scores_equal_a_plain_version(spark, monkeypatch, lexicon):
    monkeypatch.setattr(class_lm, "LEXICON", lexicon)
    monkeypatch.setattr(class_lm, "STARTERS", 3)
    pick = random.Random(2)
    made_up = [" ".join(pick.choice(["red", "blue", "cat", "dog", "runs", "sits", f"w{pick.randrange(60)}"]) for _ in range(pick.randrange(30)))
               for _ in range(60)]
    docs = documents(spark, ODD_TEXTS + made_up)
    docs = docs.union(docs.where("doc_id in (4, 20)")).union(docs.where("doc_id = 21").withColumn("doc_id", F.lit(None)))
    rows = docs.selectExpr("doc_id id", "coalesce(doc_id % 4 != 0, false) training", "cast(text as binary) text").cache()
    found = class_lm.cluster_words(rows)
    of = dict(zip(found.lexicon, found.class_of[1:])) | {r.word.replace(b"\n", b""): r["class"] for r in found.others.collect()}
    tokens = lambda r: bytes(r.text or b"").lower().split() + [b""]
    texts = [(r.id, r.training, tokens(r)) for r in rows.collect()]
    counts = collections.Counter(w for _, training, t in texts if training for w in t)
    rare = class_lm.CLASSES
    assert of.keys() == counts.keys() and all((of[w] == rare) == (n == 1) for w, n in counts.items())
    mass = collections.Counter({rare: 1})
    for w, n in counts.items():
        mass[of[w]] += n
    pairs = lambda t: [(of.get(a, rare), of.get(b, rare)) for a, b in zip([b""] + t, t)]
    moves = collections.Counter(p for _, training, t in texts if training for p in pairs(t))
    leaving = collections.Counter()
    for (a, _), n in moves.items():
        leaving[a] += n
    once = sum(n == 1 for n in counts.values())

    def score(t):
        total = 0.0
        for w, (a, b) in zip(t, pairs(t)):
            within = counts[w] if b != rare else 0.5 if w in counts else 0.5 * once + 1
            total += math.log10((moves[a, b] + 10 * mass[b] / sum(mass.values())) / (leaving[a] + 10) * within / mass[b])
        return total

    got = sorted((r.id or -1, r.n_tokens, r.score) for r in class_lm.score_texts(docs, "doc_id % 4 != 0").collect())
    want = sorted((i or -1, len(t), score(t)) for i, _, t in texts)
    assert len(got) == len(want) and all(g[:2] == w[:2] and math.isclose(g[2], w[2], rel_tol=1e-6) for g, w in zip(got, want))


def test_language_and_quality_on_held_out_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = langid.identify(docs, docs.where("doc_id % 3 != 1"), ["doc_id", "lang"]).where("doc_id % 3 = 1").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    scores = quality.score_quality(docs, labels.where("doc_id % 5 != 0"))
    pairs = scores.join(labels.where("doc_id % 5 = 0").withColumnRenamed("doc_id", "id"), "id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in pairs]) > 0.95


def test_words_beyond_a_languages_most_frequent_keep_their_counts(spark, monkeypatch):
    monkeypatch.setattr(langid, "MODEL_WORDS", 2)
    # Made-up languages: "zeta" is among the two most frequent words of "yy" alone, "omega" of none.
    training = spark.createDataFrame([("en", "the of " * 40 + "zeta " * 30 + "omega " * 20), ("xx", "omegal bega " * 30),
                                      ("yy", "ka " * 9 + "zeta")], "lang string, text string")
    docs = spark.createDataFrame([(0, "zeta"), (1, "omega"), (2, "12")], "doc_id long, text string")
    found = {r.doc_id: r for r in langid.identify(docs, training, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["en", "en", "und"]
    shares = 30 / 131, 0.5 / 61, 1 / 11
    assert math.isclose(found[0].score, shares[0] / sum(shares))


@pytest.mark.parametrize("model_words", [4, 50_000])
def test_languages_equal_a_plain_version(spark, monkeypatch, model_words):
    monkeypatch.setattr(langid, "MODEL_WORDS", model_words)
    pick = random.Random(3)
    word = lambda letters_: "".join(pick.choice(letters_) for _ in range(pick.randrange(1, 8)))
    made_up = [(lang, " ".join(word(letters_) for _ in range(40))) for lang, letters_ in [("aa", "abcdé"), ("bb", "bcdef"), ("cc", "日本語ab")] * 5]
    training = spark.createDataFrame(made_up + [(None, "zzz"), ("aa", None)], "lang string, text string")
    texts = [" ".join(word("abcdefé日本x") for _ in range(n)) for n in range(1, 30)] + ["①", "xyz", "q", None, "", "12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    counts = collections.defaultdict(collections.Counter)  # by length (0: words) and language
    for lang, text in made_up:
        for w in text.split():
            counts[0, lang][w] += 1
            for length in range(1, 5):
                counts[length, lang].update(langid.grams(w, length))
    logs = lambda k, term: np.array([math.log((counts[k, lang][term] or 0.5) / (sum(counts[k, lang].values()) + 1)) for lang in ("aa", "bb", "cc")])
    seen = lambda k, term: any(counts[k, lang][term] for lang in ("aa", "bb", "cc"))

    def scores(w):
        if seen(0, w):
            return logs(0, w)
        for length in range(4, 0, -1):
            found = [logs(length, g) for g in langid.grams(w, length) if seen(length, g)]
            if found:
                return sum(found) / len(found)
        return np.zeros(3)

    for r in langid.identify(docs, training, ["id"]).collect():
        words = langid.letters(texts[r.id])
        if not words:
            assert (r.lang_pred, r.score) == ("und", 0.0)
            continue
        total = sum(map(scores, words))
        assert r.lang_pred == ("aa", "bb", "cc")[int(total.argmax())] or np.sort(total)[-1] - np.sort(total)[-2] < 1e-9
        assert math.isclose(r.score, 1 / np.exp(total - total.max()).sum(), rel_tol=1e-9)


def test_empty_tables(spark, tmp_dir):
    docs = documents(spark, ODD_TEXTS).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    token_files.write_token_files(docs, f"{tmp_dir}/none", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for result in (simhash.near_duplicate_groups(docs), suffix_dedup.remove_repeats(docs), mixing.taken_words(docs),
                   class_lm.score_texts(docs, "true"), langid.identify(docs, docs, ["doc_id"]), quality.score_quality(docs, labels),
                   pivot_search.top_k(vectors), projection_dedup.near_duplicate_vectors(vectors),
                   token_files.read_token_files(spark, f"{tmp_dir}/none")):
        assert result.count() == 0


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ODD_TEXTS)
    assert {r.lang_pred for r in langid.identify(docs, docs.limit(0), ["doc_id"]).collect()} == {"und"}
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in class_lm.score_texts(docs, "false").collect())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, labels).collect()} == {0.5}
