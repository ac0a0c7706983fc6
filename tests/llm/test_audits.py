"""The corpus audits and the quality rules against plain Python versions, on made-up rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from fuelgrid.llm import decision_rules, filter_audit, source_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, part string, n long, bucket string"


def corpus(rows: int = 240) -> list[tuple]:
    """Invented texts with copies, NULLs, empty texts, very long terms and columns named like internal ones."""
    pick = random.Random(5)
    words = ["The", "cat", "straße", "ÉTÉ", "internationalization", "abcdefgh", "abcdefghi", "x" * 40, "日本語", "a1b", "#tag", "|", "UP", "é"]
    texts: list[str | None] = [None, "", " ", "12 _ !", "ab " * 3000]
    for _ in range(rows):
        size = pick.choice((0, 3, 12, 60, 220))
        texts.append(" ".join(pick.choices(words, k=size)) + pick.choice(("", "\n", "\na b c d e\na b c d e")))
    texts += pick.sample(texts, 40)
    return [(pick.randrange(10_000) * 1000 + i, t, pick.choice(("en", "de", None)), pick.choice(("web", "news", "", None, "book")), "x", 1, "y")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


def plain_divergence(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    counts, found_in, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        found_in[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in found_in[lang].items() if n >= min_docs]
        sources = [s for g, s in groups if g == lang]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, own = shares(sum((counts[lang, s] for s in sources), Counter())), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs", [2, 40, 10_000])
def test_source_divergence_equals_a_plain_version(docs, min_docs):
    found = source_divergence.divergence(docs, min_docs=min_docs, top_terms=5).collect()
    assert sorted(map(tuple, found)) == plain_divergence(corpus(), min_docs, 5)


def test_radix_order_is_the_stable_order_of_the_words():
    numbers = np.random.default_rng(3)
    high, low = (numbers.integers(0, 1 << 63, 500, dtype=np.uint64) >> np.uint64(60) for _ in range(2))
    assert source_divergence.radix_order([high, low]).tolist() == np.lexsort((low, high)).tolist()


def test_shares_stay_exact_beyond_64_bits(spark):
    n, total, terms = 3 * 10 ** 12 + 1, 7 * 10 ** 12, 10 ** 6
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    value = row.select(source_divergence.share(row.n, row.total, row.terms)).first()[0]
    assert value == 1 + 10 ** 9 * (n + 5) // (total + 5 * terms)


def plain_effects(rows: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    seen, sets = set(), defaultdict(lambda: [0, 0, 0])
    for doc, text, _, source, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        fails = ("A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
                 + "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
                 + "E" * (text in seen))
        seen.add(text)
        good, toxic = labels.get(doc, (0, 0))
        for k, one in enumerate((1, good == 1, toxic == 1)):
            sets[source or "", fails][k] += one
    out, removed_in_all = {}, Counter()
    for part in {p for p, _ in sets}:
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order):
                row = [0] * 6
                for (other, fails), (n, good, toxic) in sets.items():
                    if other != part:
                        continue
                    gone, fail = bool(set(order[:step]) & set(fails)), letter in fails
                    for k, add in enumerate((not gone and not fail, not gone and fail, gone and fail, fails == letter)):
                        row[k] += n * add
                    if fail and not gone:
                        row[4], row[5] = row[4] + good, row[5] + toxic
                out[part, "".join(order), step + 1] = row
                removed_in_all[part, letter] += row[1]
    return sorted((*key, *row, removed_in_all[key[0], key[1][key[2] - 1]]) for key, row in out.items())


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_filter_effects_equal_a_plain_version_whatever_the_order_of_the_files(spark, docs, tmp_dir, files_per_batch):
    rows = corpus()
    marks = {r[0]: (i % 2, int(i % 5 == 0)) for i, r in enumerate(rows) if i % 3}
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()], "doc_id long, quality int, toxic int")
    # Ids fall from file to file, so that each one brings smaller ids for texts seen before.
    for k, part in enumerate(sorted(rows, reverse=True)[i::4] for i in range(4)):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/documents")
    counts = filter_audit.count_failures(spark, f"{tmp_dir}/documents", labels, files_per_batch=files_per_batch)
    assert sorted(map(tuple, filter_audit.order_effects(counts).collect())) == plain_effects(rows, marks)


def test_filter_effects_of_no_documents(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_effects(filter_audit.count_failures(spark, f"{tmp_dir}/documents", labels)).collect() == []


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}))


def test_rules_drop_what_the_labels_call_bad(spark, docs):
    pick = random.Random(1)
    good = lambda: " ".join(f"w{pick.randrange(5000)}" for _ in range(80))
    rows = [(i, good() if i % 4 else " ".join(f"{w} #" for w in good().split())) for i in range(1200)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1200) if i % 5], "doc_id long, quality int")
    verdicts = {r.id: r for r in decision_rules.judge(made, labels).collect()}
    assert sum(verdicts[i].kept == (i % 4 > 0) for i in range(0, 1200, 5)) >= 235  # of 240 that had no label
    odd = decision_rules.judge(docs, labels.limit(0)).collect()
    expected = {r[0]: plain_counts(r[1]) for r in corpus()}
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in odd} == expected
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept != r.base_failed for r in odd)


def test_rules_need_both_kinds_of_labels():
    x = np.arange(30.0).reshape(-1, 1)
    assert decision_rules.learn_rules(x, np.ones(30, bool), ["a"]) == []
    assert decision_rules.learn_rules(x[:0], np.ones(0, bool), ["a"]) == []
    x = np.arange(600.0).reshape(-1, 1)
    rule = decision_rules.learn_rules(x, x[:, 0] > 400, ["a"])[0]
    assert rule[0].above and 380 < rule[0].limit < 420 and str(rule[0]).startswith("a > ")
