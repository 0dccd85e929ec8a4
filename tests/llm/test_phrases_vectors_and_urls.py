"""Phrase mining, vector clusters and URL rules against brute force. All rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from plantpulse.llm.centroids import cluster_vectors
from plantpulse.llm.collocations import mine_collocations
from plantpulse.llm.url_rules import judge_urls

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def phrases_by_counting(docs, support, percent, top):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 6):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    found = Counter()
    for lang, every in counts.items():
        total = sum(n for p, n in every.items() if len(p) == 1)
        frequent = {p: n for p, n in every.items() if n >= support and len(p) > 1}
        around = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(n, around[p[i:i + size]])
        ranked = []
        for p, a in frequent.items():
            if 100 * around[p] < percent * a:
                score, k = min((1000 * a * total // (every[p[:k]] * every[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), every[p[:k]], every[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found[lang, rank, phrase.decode(), -a, left, right, total, -score] += 1
    return found


def test_phrases_equal_a_full_count(spark):
    draw = random.Random(5)
    vocabulary = ["The", "the", "é", "日本", "a", "b", "c", "new", "york", "x-y", "\x00", "İ"]
    texts = []
    for i in range(300):
        words = draw.choices(vocabulary, k=draw.randint(0, 30))
        texts.append(("".join(w + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "?"]) for w in words), ["en", "de", None][i % 3]))
    texts += [(None, "en"), ("", None), (" \t", "fr"), ("new york " * 5000, "en"), ("New York, " * 300, "de")] + texts[:5]
    docs = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(texts)],
                                 "doc_id long, text string, lang string, phrase string, n int")
    for support, percent, top in ((4, 100, 2000), (2, 60, 7)):
        for parts in (1, 9):
            got = mine_collocations(docs.repartition(parts), support, percent=percent, top=top)
            assert Counter(map(tuple, got.collect())) == phrases_by_counting(texts, support, percent, top)
    assert mine_collocations(docs.where("false")).count() == 0
    assert mine_collocations(docs.where("doc_id = 0"), 1000).count() == 0


def clusters_by_comparing(vectors, k, rounds):
    ids, values = zip(*vectors)
    x = np.array(values, np.int64)
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), values[i]))
    centroids = x[order[:k]].copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        for c in range(len(centroids)):
            if not last and (own == c).any():
                centroids[c] = x[own == c].sum(axis=0) // (own == c).sum()
    least = apart.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return Counter((i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), digests[c])
                   for i, c, d in zip(ids, own, least))


def test_clusters_equal_a_full_comparison(spark):
    draw = np.random.default_rng(7)
    for size, count in ((5, 400), (8, 3)):
        vectors = [(i, (np.round(draw.normal(i % 4, 0.3, size) * 256) / 256).tolist()) for i in range(count)]
        vectors += [vectors[0]] * 20 + [(999, [1000.0] + [0.0] * (size - 1))]
        odd = [(1000, None), (1001, []), (1002, [1.0] * (size + 1)), (1003, [float("nan")] * size),
               (1004, [float("inf")] * size), (1005, [None] * size)]
        table = spark.createDataFrame([(*row, 1) for row in vectors + odd], "vec_id long, embedding array<float>, cluster int")
        whole = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in vectors]
        got = cluster_vectors(table.repartition(3), clusters=7, rounds=3, size=size)
        assert Counter(map(tuple, got.collect())) == clusters_by_comparing(whole, 7, 3)
    assert cluster_vectors(table.where("false"), size=size).count() == 0


def test_url_rules_equal_trying_each(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("EXAMPLE.com", "block"), ("com/de/", "block"), ("com/de/", "allow"), (None, "block")]
    urls = [None, "", "example.org/es/", "http://example.org", "http://example.org/es/a", "https://a.Example.ORG/es/?q=://x/fr/",
            "http://badexample.org/es/", "http://x.example.org/en/12#a", "http://example.org/en/2", "ftp://a.b.com/fr/x",
            "http://example.com?x", "http://example.com/de/", "http://com/de/é", "http://org:80/", "://", "a://b://c", "http://..org/",
            "http://a.org/" + "x" * 100_000, "http://" + "a." * 5_000 + "com/de/"]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls * 2)] + [(None, urls[4], "h", "r")] * 2,
                                  "page_id long, url string, host string, rule string")
    table = spark.createDataFrame(rules, "rule string, verdict string")

    def judge(url):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host, best = host.translate(LOWER), None
        for rule, verdict in sorted((r for r in rules if r[0]), key=lambda r: r[1]):
            own, slash, start = rule.partition("/")
            own = own.translate(LOWER)
            if ("." + host).endswith("." + own) and path.startswith(slash + start) and (
                    best is None or len(rule) >= len(best[0])):
                best = own + slash + start, verdict
        return host, path, *(best or (None, "allow"))

    got = judge_urls(pages, table)
    assert Counter(map(tuple, got.collect())) == Counter((r.page_id, *judge(r.url)) for r in pages.collect())
    assert {r.verdict for r in judge_urls(pages, table.where("false"), "block").collect()} == {"block"}
    assert judge_urls(pages.where("false"), table).count() == 0
