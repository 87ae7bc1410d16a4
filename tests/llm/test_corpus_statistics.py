"""Collocations, source mixing and centroid clusters, compared with plain Python on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from carbonledger.llm import centroids, collocations, mixing

SCHEMA = "doc_id bigint, text string, lang string, source string, n int, size string, f string"


def documents(spark, rows):
    """Documents (text, lang, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, *row, 7, "x", "y") for k, row in enumerate(rows)], SCHEMA)


def counted_phrases(rows, least, most):
    """The collocations of (text, lang) rows, found by counting every phrase."""
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in found.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        hidden = {q for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (q := p[i:j]) != p and a >= phrases[q]}
        scored = []
        for p in phrases.keys() - hidden:
            score, cut = min((1000 * phrases[p] * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -phrases[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, k, p.decode(), -a, left, right, n[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_collocations_equal_a_full_count(spark):
    rng = random.Random(3)
    words = ["a", "B", "été", "c d", "日本", "e|f", "g", "h"] + [f"w{k}" for k in range(60)]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 60))),
              rng.choice(["en", "fr", None])) for _ in range(150)]
    passage = " ".join(rng.choice(words) for _ in range(90))
    texts += [(f"x{k} {passage}", "en") for k in range(9)] + [(None, "en"), ("", "fr"), (" .. ", None), ("one two", "xx")]
    texts += [("la " * 5_000, "it"), (" ".join(f"v{k % 300}" for k in range(6_000)), "it")]  # far longer than a chunk
    docs = documents(spark, [(text, lang, "s") for text, lang in texts])
    for most in (2_000, 3):
        assert sorted(map(tuple, collocations.collocations(docs, least=4, most=most).collect())) == counted_phrases(texts, 4, most)


def test_collocations_of_nothing(spark):
    for rows in ([], [(None, None, None)], [("alone", "en", "s")]):
        assert collocations.collocations(documents(spark, rows), least=1).count() == 0


def test_chunks_hold_every_word_once(spark):
    text = " ".join(f"w{k}" for k in range(3_000))
    chunks = collocations.chunks_of(documents(spark, [(text, "en", "s"), (text, "en", "s")])).collect()
    assert sum(r.own * r.n for r in chunks) == 6_000 and len(chunks) > 30 and {r.n for r in chunks} == {2}


def shares(sizes, weights, share, most):
    """Targets found by sharing the excess out again until no source is above its limit."""
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        unit = left / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and unit * weights[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else unit * weights[s] for s in sizes}
        full |= over


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)  # so that small sources are split too
    rng = random.Random(5)
    rows = [(" ".join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 40))), "en", s)
            for s, n in (("big", 120), ("small", 6), ("mid", 40), (None, 10)) for _ in range(n)]
    rows += [(None, "en", "mid"), ("\t\n", "en", "empty"), ("same text", "en", "mid"), ("same text", "en", "mid"), ("word " * 3_000, "en", "big")]
    docs, weights = documents(spark, rows), {"big": 1, "small": 3, "mid": 2, None: 1, "empty": 5}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    taken = mixing.mix(docs, table, share=1.4).collect()
    assert sorted(r.doc_id for r in taken) == list(range(len(rows)))
    sizes, got, target = Counter({s: 0 for s in weights}), Counter(), {}
    for r in taken:
        text, _, source = rows[r.doc_id]
        assert r.size == len((text or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[source] += r.size
        got[source] += r.taken
        target[source] = r.target
    expected = shares(sizes, weights, 1.4, 2)
    assert all(math.isclose(target[s], expected[s], abs_tol=1e-6) and abs(got[s] - expected[s]) <= 0.5 for s in weights)
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)  # the order does not depend on the ranges, nor on how rows are dealt
    assert sorted(taken) == sorted(mixing.mix(docs.repartition(5), table, share=1.4).collect())
    texts = defaultdict(int)
    for r in mixing.mixture(docs, spark.createDataFrame(taken)).collect():
        assert (rows[r.doc_id][0] or "").startswith(r.text)
        texts[r.doc_id] += len(r.text.split())
    assert texts == {r.doc_id: r.taken for r in taken if r.taken}


def test_a_mix_of_nothing(spark):
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    assert mixing.mix(documents(spark, []), weights).count() == 0
    assert [tuple(r)[1:] for r in mixing.mix(documents(spark, [(None, "en", "s")]), weights).collect()] == [(0, 0, 0.0, 0)]


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for most in (1, 256, 1 << 27):
        planes = most.bit_length() + 1
        a, b = (rng.integers(-most, most, (n, 64)) for n in (9, 5))
        a[0], b[0] = -most, most - 1
        assert (centroids.unpack(centroids.pack(a, planes)) == a).all()
        assert (centroids.inner_products(centroids.pack(a, planes), centroids.pack(b, planes)) == a @ b.T).all()


def plain_clusters(ids, v, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), ids[i], v[i].tolist()))
    centres = v[order[:k]].copy()
    for step in range(rounds + 1):
        far = ((v[:, None] - centres[None]) ** 2).sum(2)
        where = far.argmin(1)
        for c in set(where) if step < rounds else ():
            centres[c] = v[where == c].sum(0) // (where == c).sum()
    return sorted((i, int(c), int(far[n, c])) for n, (i, c) in enumerate(zip(ids, where, strict=True))), centres.tolist()


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    good = np.round(rng.normal(0, 1, (90, 64)), 3)
    good[5:20] = good[4]  # copies, so that centroids tie and some stay empty
    rows = [(k, row.tolist(), "x") for k, row in enumerate(good)] + [(3, good[3].tolist(), "again")]
    bad = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], *([0.5] * 63 + [x] for x in (math.nan, math.inf, -math.inf, 1e300))]
    table = spark.createDataFrame(rows + [(1_000 + k, row, "bad") for k, row in enumerate(bad)], "vec_id bigint, embedding array<double>, c string")
    found, centres = centroids.clusters(table, k=12, rounds=3)
    v = np.floor(256 * np.array([row for _, row, _ in rows])).astype(np.int64)
    assert (sorted(map(tuple, found.collect())), centres) == plain_clusters([r[0] for r in rows], v, 12, 3)
    few, centres = centroids.clusters(table.filter("vec_id < 2"), k=12)
    assert few.count() == len(centres) == 2
    none, centres = centroids.clusters(table.filter("vec_id >= 1000"))
    assert none.count() == 0 and centres == []


def test_query_columns(spark, tmp_path):
    rng = np.random.default_rng(4)
    spark.createDataFrame([(k, rng.normal(0, 1, 64).tolist()) for k in range(60)], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = centroids.embedding_clusters(spark, str(tmp_path)).collect()
    assert len(rows) == 60 and {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    assert all(r.cluster_inertia == sum(o.distance for o in rows if o.cluster == r.cluster) for r in rows)
    texts = [("good day to you", "en", s) for s in ("b", "a", None) for _ in range(50)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    first, = collocations.corpus_collocations(spark, str(tmp_path)).collect()
    assert (first.phrase, first.a, first.n, first.score) == ("good day to you", 150, 600, 4_000)
    targets = {texts[r.doc_id][2]: r.target for r in mixing.mixed_documents(spark, str(tmp_path)).collect()}
    assert targets == {"a": 400.0, "b": 500 / 3, None: 1_000 / 3}
