"""Operators that group, score, encode and search, compared with brute force on small made-up rows."""

import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from carbonledger.llm import language_model, pieces, simhash, toxicity, url_filter, vector_search
from carbonledger.llm.components import components


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (41, 40), (0, 1)]
    found = dict(components(spark.createDataFrame(edges, "x int, y int")).collect())
    assert found == {**dict.fromkeys(range(42), 0), **dict.fromkeys(range(100, 130), 100)}


def test_all_near_prints_are_linked(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:  # near copies, up to 6 bits away
        values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(3)]
    values = list(dict.fromkeys(values))
    for most in (0, 3, 4, 6):
        root = {v: v for v in values}

        def find(v, root=root):
            while root[v] != v:
                v = root[v]
            return v

        for i, a in enumerate(values):
            for b in values[:i]:
                if (a ^ b).bit_count() <= most:
                    root[find(a)] = find(b)
        signed = np.array(values, np.uint64).view(np.int64).tolist()
        links = simhash.near_prints(spark.createDataFrame([(v,) for v in signed], "print bigint"), most).collect()
        found = {v: v for v in values}
        for a, b in links:
            a, b = find(a % 2 ** 64, found), find(b % 2 ** 64, found)
            found[a] = b
        groups = {frozenset(v for v in values if find(v, r) == find(w, r)) for r in (found,) for w in values}
        assert groups == {frozenset(v for v in values if find(v) == find(w)) for w in values}


def test_copies_group_under_the_first(spark):
    base = " ".join(f"w{k * k % 997}" for k in range(400))
    texts = [base, base.upper(), base.replace("w1 ", "z "), None, "", "other words entirely here now", base]
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id bigint, text string, print int")
    assert {r[0]: r.component_id for r in simhash.near_duplicates(rows).collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 0}
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def tree_score(learnt, text, depth):
    """The context tree's log10 probability of a text, decision by decision from the definition."""
    counts, longer = {}, {}
    for data, n in [(t, 1) for t in learnt] + [(text, 0)]:
        data = b"\xff" * depth + data + b"\xff"
        for at in range(depth, len(data)):
            for k in range(8):
                decided, bit = (k, data[at] >> 8 - k), data[at] >> 7 - k & 1
                for length in range(depth + 1):
                    key = data[at - length:at], decided
                    counts.setdefault(key, [0, 0])[bit] += n
                    if length:
                        longer.setdefault((key[0][1:], decided), set()).add(key)

    def own(key):
        zeros, ones = counts[key]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(key):
        if len(key[0]) == depth:
            return own(key)
        return np.logaddexp(own(key), sum(map(weighted, longer[key]))) - math.log(2)

    total, data = 0.0, b"\xff" * depth + text + b"\xff"
    for at in range(depth, len(data)):
        for k in range(8):
            mixed, left, one = 0.0, 1.0, 0.5
            for length in range(depth + 1):
                key = data[at - length:at], (k, data[at] >> 8 - k)
                zeros, ones = counts[key]
                one = (ones + 0.5) / (zeros + ones + 1) if zeros + ones else one
                share = 1.0 if length == depth else math.exp(own(key) - math.log(2) - weighted(key))
                mixed, left = mixed + left * share * one, left * (1 - share)
            total += math.log10(mixed if data[at] >> 7 - k & 1 else 1 - mixed)
    return total


@pytest.mark.parametrize(("depth", "lookup"), [(5, 1 << 22), (5, 40), (2, 0), (7, 1 << 22)])
def test_scores_match_the_definition_of_the_context_tree(spark, monkeypatch, depth, lookup):
    monkeypatch.setattr(language_model, "SLICE", 30)
    texts = ["abab" * 12, "abba abab " * 5, None, "", "ünï", "ABAB", "zq", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(rows, rows.doc_id < 5, depth=depth, lookup=lookup).collect()}
    plain = [(t or "").encode().lower() for t in texts]
    for k, text in enumerate(plain):
        # A text that is scored adds contexts without counts, which code nothing and so change no weight.
        assert found[k] == pytest.approx(tree_score(plain[:5], text, depth), rel=1e-5)


def test_slabs_are_cut_only_between_suffixes(monkeypatch):
    monkeypatch.setattr(language_model, "SLAB", 4)
    suffixes = [1] * 2 + [5] * 13 + [3] + [2] * 4 + [9] * 3 + [7]
    runs = np.array([k << 32 | suffix << 8 for k, suffix in enumerate(suffixes)])
    batches = [pa.RecordBatch.from_arrays([pa.array(runs[k:k + 3]), pa.array(runs[k:k + 3])], ["run", "learnt"])
               for k in range(0, len(runs), 3)]
    slabs = [found for found, _ in language_model._slabs(batches, 1)]
    assert np.concatenate(slabs).tolist() == runs.tolist() and len(slabs) > 2
    held = [set((found >> np.uint64(8) & np.uint64(255)).tolist()) for found in slabs]
    assert sum(map(len, held)) == len(set().union(*held))


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "abc")], "doc_id bigint, text string")
    assert language_model.score_texts(rows, rows.doc_id < 0).first().score == pytest.approx(4 * math.log10(1 / 256))
    assert language_model.score_texts(rows.limit(0), rows.doc_id > 0).count() == 0


def test_base_scores(spark):
    texts = ["a b a", "A c", None, "", "b d d", "x" * 9000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_model.score_texts(rows, rows.doc_id < 4).collect()}
    counts, total, distinct = {"a": 3, "b": 1, "c": 1, "": 4}, 9, 4
    for k, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), ""]
        want = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert found[k].base_score == pytest.approx(want)
        assert (found[k].n_tokens, found[k].n_known) == (len(tokens), sum(t in counts for t in tokens))


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_ways(text, v):
    if not text:
        return [0.0]
    ends = [k for k in range(1, len(text) + 1) if text[:k] in v.scores]
    ways = [v.scores[text[:k]][1] + rest for k in ends for rest in all_ways(text[k:], v)]
    if 1 not in ends:
        ways += [v.unknown * len(text[0].encode()) + rest for rest in all_ways(text[1:], v)]
    return sorted(ways, reverse=True)


@pytest.mark.parametrize("text", ["hello worlds", "a  b\n c", "▁x \t", "é", "the the th", "\n", " "])
def test_best_encodings_match_all_ways(vocabulary, text):
    (ids, scores), = pieces.encode_batch([text], vocabulary, 4)
    assert np.allclose(scores, all_ways(f" {text}", vocabulary)[:4])
    assert b"".join(vocabulary.decoded[k] for k in ids)[1:].decode() == text


@pytest.mark.parametrize("text", ["hello worlds", "a  b\n c", "é the 漢字 é", "the the th", "\n", "", "word " * 40 + "x"])
def test_all_listed_encodings_have_ids(vocabulary, text):
    (ways, scores), = pieces.encodings([text], vocabulary, 4)
    assert len(ways) == len(scores) == len({tuple(ids.tolist()) for ids in ways})
    log = {number: log for number, log in vocabulary.scores.values()}
    for ids, score in zip(ways, scores, strict=True):
        assert pieces.decode_ids(ids, vocabulary.decoded) == text
        assert sum(log.get(k, vocabulary.unknown) for k in ids.tolist()) == pytest.approx(score)


def test_long_words_are_cut_where_no_piece_crosses(vocabulary, monkeypatch):
    texts = ["日本語の文章です。" * 60 + "the end", "word" * 100 + "中文the " + "é中" * 200]
    found = pieces.encode_batch(texts, vocabulary, 3)
    monkeypatch.setattr(pieces, "_LONG", 10 ** 9)
    for (ids, scores), (whole, whole_scores) in zip(found, pieces.encode_batch(texts, vocabulary, 3), strict=True):
        assert ids.tolist() == whole.tolist() and np.allclose(scores, whole_scores)
    monkeypatch.undo()
    (ids, _), = pieces.encode_batch(["漢字仮名交じり文" * 50_000], vocabulary, 3)
    assert pieces.decode_ids(ids, vocabulary.decoded) == "漢字仮名交じり文" * 50_000


def test_many_texts_are_encoded_in_little_memory(vocabulary):
    rng = random.Random(1)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(3, 9))) for _ in range(2_000)]
    texts = pa.array([" ".join(rng.choices(words, k=1_000)) for _ in range(1_000)])
    tracemalloc.start()
    try:
        for part in pieces._slices(texts):
            pieces._encoded_slice(part, vocabulary, 3)
        assert tracemalloc.get_traced_memory()[1] < 90_000_000
    finally:
        tracemalloc.stop()


def test_encoding_round_trip(spark, vocabulary):
    texts = [None, "", "  two  spaces ", "▁▁ \x00 \x7f 😀 日本語\r\n", "x" * 20_000, "word " * 5_000, "same", "same"]
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, ids int")
    found = pieces.encoded(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(found) == len(texts) and all(r.exact for r in found)
    assert all(len(r.next_ids) == len(r.scores) - 1 for r in found)


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_top_products_match_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 8)) * np.exp(spread * rng.normal(size=(3000, 1)))
    vectors[:300] = vectors[300:600] * 1.01  # near copies, so that cosines are high
    vectors[5] = vectors[6] = vectors[7]
    whole = np.floor(vectors * 1024).astype(int)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "vec_id bigint, vector array<bigint>")
    found = vector_search.top_products(rows, rows.filter("vec_id % 50 = 0")).collect()
    want = set()
    for q in range(0, 3000, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(3000), -scores)) if k != q][:10]
        want |= {(q, r + 1, int(k), int(scores[k])) for r, k in enumerate(best)}
    assert set(map(tuple, found)) == want
    assert vector_search.top_products(rows.limit(0), rows.limit(0)).count() == 0


def test_long_vectors_count_wherever_they_stand():
    finder = vector_search.Finder(np.array([-1]), np.array([[1, 0]]), 2)
    finder.add(np.array([1, 2]), np.array([[50, 0], [50, 0]]))
    finder.add(np.arange(10, 15), np.array([[10, 90], [9, 0], [8, 0], [100, 0], [99, 0]]))
    assert finder.found[1].tolist() == [13, 14]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    plain, bad = [f"plain{k}" for k in range(300)], ["nasty", "vile", "rotten"]  # stand for insults
    texts = [" ".join(rng.choices(plain, k=30) + (rng.choices(bad, k=3) if k % 8 == 0 else [])) for k in range(1600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(0, 1200, 2)] + [(None, 1), (3, None)], "doc_id int, toxic int")
    model = toxicity.train(docs.filter("doc_id < 1200"), labels)
    scores = [model.score(t.encode()) for t in texts[1200:]]
    right = [(s >= toxicity.THRESHOLD) == (k % 8 == 0) for k, s in enumerate(scores)]
    assert np.mean(right) > 0.97
    assert 0 <= model.score(None) == model.score(b"") < toxicity.THRESHOLD
    assert toxicity.train(docs, labels.limit(0)).score(b"nasty") < 1e-9


def test_rare_signs_of_toxicity_count_beyond_the_sample(spark):
    rng = random.Random(6)
    plain = [f"plain{k}" for k in range(50)]  # "nasty" and "slur" stand for insults
    texts = [" ".join(rng.choices(plain, k=10) + ["slur" if k % 200 == 0 else "nasty"] * (k % 8 == 0)) for k in range(2400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(2400)], "doc_id int, toxic int")
    model = toxicity.train(docs, labels, max_toxic=10, max_unlabelled=100)
    assert model.score(b"plain1 slur") >= toxicity.THRESHOLD > model.score(b"plain1 plain2")


def test_urls(spark):
    urls = ["https://a.example.org/es/1", "https://example.org/en/12?x=/fr/", "http://x.com/fr/", "HTTP://WWW.X.COM/de/9#a", "ftp://badorg/x",
            None, "", "no scheme", "x://", "http://u.net?q", "http://u.net/a/1", "http://example.org"]
    rows = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id int, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows, url_filter.RULES).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("x.com", "/fr/", "com/fr/", "allow") and found[3] == ("www.x.com", "/de/9", "com/de/", "block")
    assert found[4][:3] == ("badorg", "/x", None) and found[5][:3] == found[7][:3] == found[8][:3] == ("", "", None)
    assert found[9][:2] == ("u.net", "") and found[11][2] is None and len(found) == len(urls)


def test_deep_rules_tell_deep_branches_apart(spark):
    urls = [f"http://h.net/a/b/c/{part}/{k}" for part in ("ads", "news") for k in range(40)]
    rules = [("block", "h.net", "/a/b/c/ads/"), ("allow", "h.net", "/a/b/c/news/")]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()
    assert all((r.purity > 0.7) if "/ads/" in r.path else (r.purity < 0.3) for r in found) and len(found) == 80


def test_templates_learn_from_labelled_pages(spark):
    rows = [("h.net", ["ads", "*"], k % 10 > 0) for k in range(60)] + [("h.net", ["news", "*"], False) for _ in range(60)]
    rows += [("h.net", ["ads", "*"], None), ("new.net", [], None)]
    found = {(r.host, *r.template): r for r in url_filter.template_purity(
        spark.createDataFrame(rows, "host string, template array<string>, blocked boolean")).collect()}
    assert found["h.net", "ads", "*"].purity > 0.7 > 0.2 > found["h.net", "news", "*"].purity
    assert found["h.net", "ads", "*"].branch == "/ads" and found["new.net",].branch == ""


def test_pages_without_a_rule_are_judged_by_their_templates(spark):
    names = [f"{a}{b}" for a in ("anna", "ben", "cleo", "dan", "eva", "finn") for b in "bcdfghjk"]
    urls = [f"http://{host}/{part}/{name}/{end}" for host in ("a.com", "b.com", "c.net") for name in names
            for part, end in (("ads", "x"), ("news", "x"), ("user", "spam"), ("user", "about"))]
    rules = [("block", "com", "/ads/"), ("allow", "com", "/news/")]
    rules += [("block", "a.com", f"/user/{name}/spam") for name in names[:20]]
    rules += [("allow", "a.com", f"/user/{name}/about") for name in names[:20]]
    urls += [None, "", urls[0], "http://c.net", "http://c.net/" + "x" * 100_000]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.judge_urls(rows, rules).collect()
    assert len(found) == len(urls)
    for r in found:
        kind = r.path.split("/")[1::2]
        if kind in (["ads", "x"], ["user", "spam"]):
            assert r.verdict == "block", r
        elif kind in (["news", "x"], ["user", "about"]):
            assert r.verdict == "allow", r
    # Labelled pages of a.com under /user/*/spam: 20, all blocked, smoothed by the levels above, from all pages to the branch.
    labelled = [(r.path.split("/")[1::2], r.verdict == "block") for r in found if r.host == "a.com" and r.rule]
    everywhere = [r.verdict == "block" for r in found if r.rule]
    share = (sum(everywhere) + 1) / (len(everywhere) + 2)
    for branch in ([], ["user"], ["user", "spam"]):
        under = [blocked for path, blocked in labelled if path[:len(branch)] == branch]
        n, b = len(under), sum(under)
        if abs(b - n * share) > url_filter.CLEAR * (n * share * (1 - share)) ** 0.5:
            share = (b + url_filter.WEIGHT * share) / (n + url_filter.WEIGHT)
    spam = [r for r in found if r.host == "a.com" and r.path.endswith("/spam") and not r.rule]
    assert len(spam) == 28 and all(r.purity == pytest.approx(share) and r.branch == "/user/*/spam" for r in spam)
