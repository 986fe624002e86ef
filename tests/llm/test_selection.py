"""Similar documents, source mixing, languages and url rules against plain versions."""

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import byte_gru, language_id, ngram_join, source_mix, url_rules
from tidemark.llm.prefix_tree import Groups, PrefixTree, similar
from tidemark.llm.shingles import shingle_set


def brute_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    groups = Groups()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and similar(len(sets[a] & sets[b]), len(sets[a]), len(sets[b]), 80):
                groups.join(a, b)
    return {i: (len(s), groups.find(i)) for i, s in sets.items()}


def test_similar_documents(spark, monkeypatch):
    rng = random.Random(2)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One TWO", 5: "two one"}
    passage = [f"p{i}" for i in range(60)]
    for i in range(6, 160):
        if i % 3 and i > 20:  # copies with a few changes, which can form chains
            words = (texts[rng.randrange(6, i)] or "").split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
        else:
            words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(1, 120))] + passage * (i % 2)
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, size int")
    expected = brute_components(texts)
    for documents in (ngram_join.TREE_DOCUMENTS, 7):  # the second parts every larger centre
        monkeypatch.setattr(ngram_join, "TREE_DOCUMENTS", documents)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()} == expected


def test_shingle_sets_ascend_without_repeats():
    for text, size in ((None, 0), (" ", 0), ("a", 1), ("a b", 1), ("a " * 30, 1), ("a b c " * 20, 3), (" ".join(map(str, range(300))), 296)):
        shingles = shingle_set(text)
        assert shingles.dtype == np.uint64 and len(shingles) == size and np.array_equal(shingles, np.unique(shingles))


def test_only_one_of_equal_documents_meets_others(spark):
    text, other, lone = (" ".join(f"{name}{i}" for i in range(50)) for name in "tol")
    near = f"{text} end"
    # Document 4 comes twice: once as a copy of 1, once as one of 7. Document 9 repeats in other letters what only 8 has.
    rows = [(1, text), (2, text), (3, near), (4, text), (4, other), (5, near), (7, other), (8, lone), (9, lone.upper()), (None, text), (10, None), (11, ""), (12, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    described = ngram_join.features(docs, 80)
    met = ngram_join.meetings(described, ngram_join.distinct_sets(described), 80)
    assert {r.doc_id for r in met.collect()} == {1, 3, 4}
    found = {(r.doc_id, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {(i, 1) for i in (1, 2, 3, 4, 5, 7)} | {(8, 8), (9, 8), (None, None), (10, 10), (11, 11), (12, 12)}


def test_frequent_shingles_are_counted_in_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "COUNTED_TOGETHER", 3)
    often, seldom = (" ".join(f"{name}{i}" for i in range(40)) for name in "os")
    texts = [f"{often} {seldom if i < 9 else ''} own{i}" for i in range(10)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    least, more, _ = ngram_join.frequent_shingles(docs)

    def found(text, level):
        shingles = shingle_set(text)
        return ngram_join.is_set(level, (shingles[shingles < ngram_join.HALF] & np.uint64(ngram_join.FILTER_BITS - 1)).astype(np.int64))

    assert len(found(often, least)) and found(often, least).all()
    assert not found(seldom, least).any() and not found(often, more).any()


def test_prefix_tree_against_all_pairs():
    rng = random.Random(3)
    for _ in range(200):
        sets = [set(rng.sample(range(30), rng.randint(1, 20)))]
        for _ in range(25):
            changed = set(rng.choice(sets)) ^ set(rng.sample(range(30), rng.randint(0, 3)))
            sets.append(changed or {1})
        tree, groups = PrefixTree(80), Groups()
        for i, one in enumerate(sets):
            tree.add(i, np.array(sorted(one), np.uint64))
            for j in range(i):
                if similar(len(one & sets[j]), len(one), len(sets[j]), 80):
                    groups.join(i, j)
        assert [tree.groups.find(i) for i in range(len(sets))] == [groups.find(i) for i in range(len(sets))]


def test_source_mix(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randint(0, 40)) for i in range(3000)] + [(3000, "d", None), (3001, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = source_mix.document_sizes(docs)
    mixed = source_mix.with_copies(sizes, source_mix.copies_rule(sizes, source_mix.source_targets(sizes))).collect()
    totals, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        totals[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert len(mixed) == len(rows)
    weights, left, free = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1])), 1.5 * sum(totals.values()), set(totals)
    while over := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 2 * totals[s]}:
        assert all(abs(target[s] - 2 * totals[s]) < 1e-6 for s in over)
        left -= sum(2 * totals[s] for s in over)
        free -= over
    for s in free:
        assert abs(target[s] - left * weights[s] / sum(weights[f] for f in free)) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 40 for s in totals)
    again = {(r.doc_id, r.source) for r in source_mix.mix(docs).collect()}
    assert again == {(r.doc_id, r.source) for r in mixed if r.copies}
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_long_documents_are_preferred(spark):
    sizes = spark.createDataFrame([(i, "a" if i % 4 else "b", 10 if i % 3 else 40) for i in range(4000)], "doc_id long, source string, size long")
    targets = source_mix.source_targets(sizes, weights=(1.0,), share=0.5)
    copies = source_mix.with_copies(sizes, source_mix.copies_rule(sizes, targets)).groupBy("source", "size").agg(F.avg("copies").alias("share"))
    share = {(r.source, r.size): r.share for r in copies.collect()}
    assert 0 < share["a", 10] < share["a", 40] - 0.2


def test_gru_gradients():
    rng = np.random.default_rng(0)
    weights = {k: w.astype(np.float64) for k, w in byte_gru.new_weights(3, 4, rng).items()}
    steps, labels = rng.integers(0, 256, (6, 5)), rng.integers(0, 4, 5)
    _, grads = byte_gru.gradients(weights, steps, labels)
    for name in weights:
        place = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        shifted = [weights | {name: weights[name].copy()} for _ in range(2)]
        shifted[0][name][place] += 1e-2
        shifted[1][name][place] -= 1e-2
        slope = (byte_gru.gradients(shifted[0], steps, labels)[0] - byte_gru.gradients(shifted[1], steps, labels)[0]) / 2e-2
        assert abs(slope - grads[name][place]) < 1e-3


def test_held_out_languages(spark, data_root):
    rows = language_id.document_languages(spark, str(data_root / "odd")).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(str(data_root / "odd" / "documents.parquet")).collect()}
    judged = [r for r in rows if r.held_out and docs[r.doc_id].lang and docs[r.doc_id].text]
    assert len(rows) == len(docs) and len(judged) > 100
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in judged]) > 0.97
    assert all((r.lang_pred, r.score) == ("und", 0) for r in rows if not any(map(str.isalpha, docs[r.doc_id].text or "")))


def test_url_rules(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/19#t": ("example.org", "/en/19", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://cheap-pills.net/a": ("cheap-pills.net", "/a", None, "block"),
        "http://x.net?u=http://y.com/de/": ("x.net", "", None, "allow"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
        "http://m.ads-track.net/": ("m.ads-track.net", "/", None, "block"),
        "http://spam-farm.net/": ("spam-farm.net", "/", None, "block"),
        "http://adult-x.net/": ("adult-x.net", "/", None, "block"),
        "http://kit.exploit.net/": ("kit.exploit.net", "/", None, "block"),
        "http://x.net/a/Online_Casino.html": ("x.net", "/a/Online_Casino.html", None, "block"),
        "http://x.net/online/a/casino": ("x.net", "/online/a/casino", None, "allow"),
        "http://adult-education.net/farm": ("adult-education.net", "/farm", None, "allow"),
    }
    urls = spark.createDataFrame([(u,) for u in expected], "url string")
    found = url_rules.judge_urls(urls, url_rules.SITE_RULES + url_rules.SPAM_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == expected


def test_url_rules_against_every_rule(spark):
    rng = random.Random(8)
    rules = url_rules.SITE_RULES + url_rules.SPAM_RULES
    words = ["casino", "online", "free", "bets", "ads", "track", "example", "www", "cheap", "pills", "news", "de", "fr", "Casino", "seo", "links"]
    urls = {f"http://{'.'.join(rng.choices(words, k=rng.randint(1, 3)))}.{rng.choice(['com', 'org', 'net'])}/{rng.choice('-/_').join(rng.choices(words, k=3))}" for _ in range(400)}
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    blocked = 0
    for row in found:
        fitting = [r for r in rules if re.search(r.pattern, row.host + row.path)]
        best = max(fitting, key=lambda r: (r.is_site, len(r.name), r.verdict, r.name), default=None)
        assert row.verdict == (best.verdict if best else "allow") and row.rule == (best.name if best and best.is_site else None)
        blocked += row.verdict == "block"
    assert len(found) == len(urls) and 50 < blocked < 350
