"""Corpus operators against libraries, brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantpulse.llm.bpe import decode_documents, encode_documents
from plantpulse.llm.components import connected_components
from plantpulse.llm.exact_dedup import CuckooIndex, find_copies
from plantpulse.llm.fingerprints import add_fingerprints, find_similar, likeness
from plantpulse.llm.html_text import blocks, extract_main_text, infer_wrappers
from plantpulse.llm.language import identify_languages, learn_languages
from plantpulse.llm.mixing import mix_sources
from plantpulse.llm.near_dedup import group_near_duplicates, links_in_block
from plantpulse.llm.packing import best_fit, pack_documents
from plantpulse.llm.token_counts import count_tokens
from plantpulse.llm.toxicity import classify_toxicity, learn_toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n\t", "a", "<|endoftext|>x", "é é   ß  x", "日本語 😀", "a" * 5000,
       "It's  12,345\x1c\x85 ok", "same text here", "same  text\nhere", "same text here"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, kept int"


def rows(spark, texts, **more):
    """Documents with other columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, more.get("lang", ["en"] * len(texts))[i], more.get("source", ["s"] * len(texts))[i],
          0, 1, 1) for i, t in enumerate(texts)], SCHEMA)


def words(count, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(count)]


def test_encoding_is_that_of_the_library_and_round_trips(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    draw = random.Random(4)
    parts = [" ", "  ", "\n", "the", "ing", "'s", "１", "é", " ", "==", "<|endoftext|>", "aa", "Z"]
    texts = ODD + ["".join(draw.choices(parts, k=20)) for _ in range(300)]
    encoded = encode_documents(rows(spark, texts), path)
    found = {r.doc_id: r.token_ids for r in encoded.collect()}
    library = Tokenizer.from_file(path)
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids
                     for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode_documents(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_token_counts_are_those_of_the_library(spark):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    for r in count_tokens(rows(spark, ODD), path, limit=5).collect():
        text = ODD[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 5)


def test_cuckoo_index_finds_live_digests_only():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (20_000, 4), dtype=np.uint64)
    index = CuckooIndex(buckets=16)
    for part in np.array_split(keys, 7):
        assert (index.find(part) == -1).all()
        index.add(part)
    assert (index.find(keys) == np.arange(len(keys))).all()
    index.remove(keys[::2])
    assert (index.find(keys[::2]) == -1).all() and (index.find(keys[1::2]) >= 0).all()
    index.add(keys[::2])
    assert (index.find(keys) >= 0).all()


def test_copies_differ_in_white_space_only(spark):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(rows(spark, ODD)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in ODD]
    assert found == {i: (plain.index(t), plain.count(t), plain.index(t) == i)
                     for i, t in enumerate(plain)}


def brute_groups(texts, size, percent):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group, sets


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(2), list(ODD)
    for base in range(12):  # groups whose members are often similar to some of the others only
        original = words(60, base)
        for _ in range(14):
            copy = list(original)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "other", *words(1, draw.random())])
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else " ".join(copy))
    found = group_near_duplicates(rows(spark, texts), words=3, percent=80).collect()
    group, sets = brute_groups(texts, 3, 80)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {
        i: (g, len(sets[i]), g == i) for i, g in enumerate(group)}


def test_members_that_the_hub_misses_are_linked():
    import pandas as pd
    apart = [np.arange(30), np.arange(2, 30), np.arange(100, 104)]
    members = pd.DataFrame({"id": [1, 2, 3], "size": [100, 100, 100], "linked": [False, False, True],
                            "apart": apart})
    assert links_in_block(members, members[:2], 85).values.tolist() == [[1, 2]]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(3)
    texts = [" ".join(["w"] * draw.randint(0, 40)) for _ in range(3000)]
    source = [draw.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = rows(spark, texts, source=source)
    found = mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    assert (found["size"] == [len(t.split()) for t in texts]).all()
    found["source"] = source
    for _, part in found.groupby("source", dropna=False):
        target = part["target"].iloc[0]
        assert target <= 3 * part["size"].sum() + 1e-6
        assert part["taken"].sum() == pytest.approx(target, abs=40)
    assert found.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(
        found["size"].sum())
    assert (found["taken"] <= 3 * found["size"]).all()
    again = mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id", ignore_index=True)
    assert (again["taken"] == found["taken"]).all()


def test_languages_of_held_out_texts(spark):
    texts = [" ".join(words(30, i, "abcdeé" if i % 2 else "mnopqü")) for i in range(200)]
    docs = rows(spark, texts + [None, "123 !?", ""], lang=["x", "y"] * 100 + [None, "x", "y"])
    profiles = learn_languages(docs.where("doc_id < 100"))
    found = {r.doc_id: r for r in identify_languages(docs, profiles).collect()}
    assert all(found[i].lang_pred == ("y" if i % 2 else "x") for i in range(100, 200))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in range(200, 203))
    assert learn_languages(docs.where("lang is null")).languages == ()


def test_fingerprints_follow_edits(spark):
    text = " ".join(words(400, 1))
    texts = [text, text, text[:900] + "!" + text[900:], " ".join(words(400, 2)), None, ""]
    prints = add_fingerprints(rows(spark, texts).select("doc_id", "text"), {"text": "fingerprint"})
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("one"))
    like = {r.doc_id: r.like for r in prints.crossJoin(first).select(
        "doc_id", likeness(F.col("one"), F.col("fingerprint")).alias("like")).collect()}
    assert like[1] == 1 and like[2] > 0.8 and like[3] < 0.25
    marks = {r.doc_id: r.fingerprint for r in prints.collect()}
    found = find_similar(prints.where("doc_id = 0"), prints)
    assert {r.fingerprint for r in found.collect()} == {marks[0], marks[2]}


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
        <nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>
        <article><h1>A &lt;{0}&gt;</h1><p>one<p>two <span class="ad">buy</span> more<br>
        line<script>x="</p>"</script><ul><li>a<li>b</ul><!-- c --></article>
        <div id="comments"><p>nice</p></div><form>Mail</form><footer>&copy;</footer></body>"""
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)]
    pages += [(6, None, None), (7, "http://g.example", "plain &amp; simple")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    for i in range(6):
        want = f"A <{i}>\none\ntwo more line\na\nb"
        assert found[i][0].startswith(f"A <{i}>") and found[i] == (want, len(want))
    assert found[6] == ("", 0) and found[7][0] == "plain & simple"
    wrapper = infer_wrappers(pages).where("host = 'h.example'").first()
    assert wrapper.region == "html/body/article" and "html/body/article/p+" in wrapper.wrapper


def test_page_text_keeps_sections_with_telling_names(spark):
    odd = ("<h2 id='search'>Search</h2><p id='notice-period'>Notice</p><section id='related-work'>"
           "<p>Related</p></section><div class='social-history'>Social</div>")
    pages = []
    for host, element in (("a.example", "article"), ("b.example", "div")):
        pages += [(len(pages) + i, f"http://{host}/{i}",
                   f"<body><{element}><p>{' '.join(words(9, i))}</p>{odd if i == 3 else ''}"
                   f"<div class='share-{i}'>Share {i}</div></{element}></body>") for i in range(8)]
    pages.append((16, "http://c.example", f"<div class='menu'>Home</div><article>{odd}</article>"))
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    kept = "Search\nNotice\nRelated\nSocial"
    assert found.pop(16) == kept
    assert found == {i: " ".join(words(9, i % 8)) + (f"\n{kept}" if i % 8 == 3 else "")
                     for i in range(16)}


def test_page_text_leaves_out_what_a_host_repeats(spark):
    pages, want = [], {}
    for host, element in (("a.example", "article"), ("b.example", "div")):
        for i in range(12):
            own = [" ".join(words(20, f"{host}{i}{n}")) for n in range(3 + i % 3)]
            if i == 7:
                own[0] = "Read our app"  # quoted where the template has another text
            blocks = [*own[:1], "Read it in our app", *own[1:], *(["Read our app"] if i != 4 else [])]
            want[len(pages)] = "\n".join(own)
            pages.append((len(pages), f"http://{host}/{i}", f"<body><{element}>" + "".join(
                f"<p class='x'>{b}</p>" for b in blocks) + f"</{element}></body>"))
        copy = " ".join(words(30, host))  # nearly the same on all pages of a host
        for i in range(6):
            want[len(pages)] = f"{i}\n{copy}"
            pages.append((len(pages), f"http://copies.{host}/{i}",
                          f"<{element}><p>{i}</p><p>{copy}</p></{element}>"))
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == want


@pytest.mark.parametrize("embedded", [
    '<svg class="a>b" />', "<svg><path/>", "<object data='x'>", "<object data='x'/>",
    "<select><option>One", "<select><option>One</select>", "<svg><title>One</title></svg>",
    "<object><p>One</p></object>"])
def test_text_after_embedded_elements_stays(embedded):
    page = f"<article><p>before {embedded}</p><p>after</p><svg><g/></svg><p>last</p></article>"
    assert [text for _, text in blocks(page)] == ["before", "after", "last"]
    assert [text for _, text in blocks(f"<div>{embedded}<p>after</p></div>last")] == ["after", "last"]


def test_toxic_texts_are_found_among_held_out_ones(spark):
    data = []
    for i in range(400):
        text = words(80, i)
        if i % 4 == 0:
            text[5:7] = ["zzbad", "qqworse"]
        data.append((i, " ".join(text), int(i % 8 == 0), int(i % 4 == 0)))
    docs = spark.createDataFrame(data + [(400, None, None, None)],
                                 "doc_id long, text string, severe int, toxic int")
    chain = learn_toxicity(docs.where("doc_id < 200"), ["toxic", "severe"])
    found = {r.doc_id: r.p_toxic for r in classify_toxicity(docs, chain).collect()}
    assert len(found) == 401
    assert all((found[i] > 0.5) == (i % 4 == 0) for i in range(200, 401) if i != 400)


def test_rare_toxic_texts_are_learned_from(spark):
    data = []
    for i in range(3000):
        text = words(30, i)
        if i % 100 == 0:
            text[5:7] = ["zzbad", "qqworse"]
        data.append((i, " ".join(text), int(i % 100 == 0)))
    docs = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    chain = learn_toxicity(docs.where("doc_id < 2000"), ["toxic"], examples=200)
    found = classify_toxicity(docs.where("doc_id >= 2000"), chain).where("p_toxic > 0.5").collect()
    assert {r.doc_id for r in found} == set(range(2000, 3000, 100))


def test_packing_loses_no_token(spark):
    lengths = [random.Random(i).randint(1, 100) for i in range(500)]
    sequences = best_fit(lengths, 100)
    assert sorted(i for s in sequences for i in s) == list(range(500))
    assert all(sum(lengths[i] for i in s) <= 100 for s in sequences)
    assert len(sequences) <= sum(lengths) / 100 * 1.05 + 1

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    texts = ODD + [" ".join(words(n, n)) for n in range(1, 60)]
    pieces = {}
    for row in pack_documents(rows(spark, texts), path, capacity=64).collect():
        tokens, places = (np.frombuffer(b, "<i4") for b in (row.token_ids, row.position_ids))
        assert row.segment_ends[0] == 0 and row.segment_ends[-1] == row.n_tokens <= 64
        for i, (a, b) in enumerate(zip(row.segment_ends, row.segment_ends[1:])):
            assert places[a:b].tolist() == list(range(b - a))
            pieces[row.doc_ids[i], row.doc_offsets[i]] = tokens[a:b].tolist()
    joined = {}
    for (doc_id, _), part in sorted(pieces.items()):
        joined.setdefault(doc_id, []).extend(part)
    decoded = decode_documents(
        spark.createDataFrame(list(joined.items()), "doc_id long, token_ids array<int>"),
        f"{TOKENIZERS}/byte_bpe_50k.json")
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t for i, t in enumerate(texts) if t}


def test_operators_take_empty_tables(spark):
    none = rows(spark, [])
    assert find_copies(none).count() == 0
    assert group_near_duplicates(none).count() == 0
    assert mix_sources(none).count() == 0
    assert count_tokens(none, f"{TOKENIZERS}/word_bpe_49k.json").count() == 0
    assert encode_documents(none, f"{TOKENIZERS}/byte_bpe_50k.json").count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
