"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from wattcast.llm import (
    contamination,
    license_scan,
    near_duplicates,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    repeated_passages,
    transcripts,
    url_filter,
)

SCHEMA = "doc_id bigint, text string, id string, node int"
WORDS = [f"w{i}" for i in np.random.default_rng(3).integers(0, 500, 400)]
#: Copies, near copies, an edited text, odd rows and columns whose names the operators use themselves.
ROWS = [
    (1, " ".join(WORDS), "x", 1), (2, " ".join(WORDS), "x", 1), (2, " ".join(WORDS), "x", 1),
    (3, " ".join([*WORDS[:390], "new", "end"]), None, None), (4, " ".join(WORDS[:200] + ["other"] * 150), "y", 2),
    (5, None, None, None), (6, "", None, None), (7, "é ü", None, 3), (None, " ".join(WORDS), None, None), (8, " \n\t ", None, 3),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).persist()


def test_near_duplicates_equal_brute_force(documents):
    sets = []
    for _, text, _, _ in ROWS:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    expected = sorted(
        (row[0] or 0, len(s), min(x[0] for x, r in zip(ROWS, root) if r == own and x[0] is not None))
        for row, s, own in zip(ROWS, sets, root))
    for tile in (near_duplicates.TILE_SHINGLES, 500):
        found = near_duplicates.near_duplicate_groups(documents, tile_shingles=tile).collect()
        assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8]


def test_repeated_passages_equal_brute_force(documents):
    texts = [(i, (t or "").encode()) for i, t, _, _ in ROWS]
    expected = []
    for i, text in texts:
        hit = bytearray(len(text))
        earlier = [t for j, t in texts if i is not None and j is not None and j < i]
        for at in range(len(text) - 49):
            if any(text[at:at + 50] in t for t in earlier):
                hit[at:at + 50] = b"\1" * 50
        expected.append((i or 0, bytes(b for b, h in zip(text, hit) if not h)))
    found = repeated_passages.remove_repeated_passages(documents).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in found) == sorted(expected)
    left = repeated_passages.without_repeated_passages(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]


def test_contamination_finds_windows_and_offsets(spark, documents):
    benchmark = spark.createDataFrame(
        [(1, " ".join(WORDS[100:120]).upper()), (2, "é  Ü"), (3, "é"), (4, None), (None, "w1")], "item_id bigint, text string")
    found = {r.doc_id: r for r in contamination.find_benchmark_passages(documents, benchmark).collect()}
    span = found[1].spans[0]
    assert (span.item_id, span.first_word, span.last_word) == (1, 100, 119)
    assert ROWS[0][1][span.start:span.end] == " ".join(WORDS[100:120])
    assert [s.item_id for s in found[7].spans] == [3]
    assert {r.doc_id for r in contamination.drop_contaminated(documents, benchmark).collect()} == {5, 6, 8}


def test_packing_is_a_round_trip_without_gaps(documents):
    pieces = packing.pack_documents(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), sequence_tokens=64).collect()
    windows, texts = {}, {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.start, bytes(p.ids), p.doc_tokens))
    for held in windows.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at == 64 or at & (at - 1) == 0
    for held in texts.values():
        assert len(b"".join(ids for _, ids, _ in sorted(held))) == 4 * held[0][2]
    assert texts[5] == [(0, b"\1\0\0\0", 1)]


def test_quality_rules_count_repeats_and_reject_symbols(spark):
    good = [(i, " ".join(np.random.default_rng(i).permutation(WORDS)[:80]), None) for i in range(40)]
    bad = [(100 + i, " ".join(w + " ***" for w in np.random.default_rng(i).permutation(WORDS)[:60]), None) for i in range(10)]
    odd = [(200, None, None), (201, "a b c a b c\na b c\n\na b c", None)]
    documents = spark.createDataFrame(good + bad + odd, "doc_id bigint, text string, words string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents, labels).collect()}
    assert all(found[i].kept for i in range(40)) and not any(found[100 + i].kept for i in range(10))
    assert (found[201].n_words, found[201].n_dup_lines, found[201].n_repeat_words) == (12, 1, 12)
    assert (found[200].n_words, found[200].n_symbols, found[200].base_failed) == (0, 0, True)
    documents = documents.drop("words")
    model = quality_classifier.fit_quality_model(
        documents, labels.union(spark.createDataFrame([(100 + i, 0) for i in range(10)], labels.schema)))
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality_classifier.quality_score(model)("text").alias("s")).collect()}
    assert min(scores[i] for i in range(40)) > max(scores[100 + i] for i in range(10))
    assert 0 <= scores[200] <= 1


def test_all_trusted_documents_are_counted(spark):
    documents = spark.range(20_100).selectExpr("id AS doc_id", "concat('w', id) AS text")
    scored = quality_rules.apply_quality_rules(documents, documents.selectExpr("doc_id", "1 AS quality"))
    assert scored.where("score != 0").isEmpty()  # trusted and other text are the same


def test_page_text_keeps_the_article_only():
    page = ("<title>x</title><header><a href='/'>Home</a></header><div class='cookie-notice'>We use cookies</div><div><h1>A &amp; B</h1>"
            "<p>One <i>t</i>wo\n three, long enough.</p></div><div class=ad>Buy</div><footer>c</footer>")
    assert page_text.main_text(page) == "A & B One two three, long enough."
    assert page_text.main_text(None) == page_text.main_text("<p></p>") == ""


@pytest.mark.parametrize("opening", [
    '<article class="post has-sidebar">', '<article class="related">', '<main id="search">', '<div class="content no-comments">',
    "<div class=with-sidebar data-role='ads'>", '<div class="content-sidebar-wrap">', '<div class="sidebar"><main>'])
def test_names_beside_the_text_do_not_drop_it(opening):
    tag = opening[1:].split()[0].rstrip(">")
    page = f"<nav>Home</nav>{opening}<div class='entry-header'><h1>Title</h1></div><p>One two three.</p></{tag}><div class='post-x site-footer'>c</div>"
    assert page_text.main_text(page) == "Title One two three."


@pytest.mark.parametrize("name", ["sidebar", "x comments", "related-posts", "social_share", "main-nav", "Ad-Banner", "comments-area"])
def test_furniture_is_known_by_whole_names(name):
    assert page_text.main_text(f"<p>One two three.</p><div class='{name}'>Four five six.</div><p>Seven eight.</p>") == "One two three. Seven eight."


def test_marked_articles_keep_their_links_and_short_ends():
    items = "".join(f"<li><a href='/{i}'>Source {i}</a></li>" for i in range(4))
    page = (f"<p>Outside.</p><article><h1><a href='/'>Title</a></h1><p>{'long text ' * 50}</p><nav>Menu</nav><ul>{items}</ul><p>End.</p>"
            "<p><a href='/more'>Read on</a></p></article><p>Outside.</p>")
    assert page_text.main_text(page) == f"Title {'long text ' * 50}Source 0 Source 1 Source 2 Source 3 End. Read on"
    assert page_text.main_text("<a class='share' href='/'>Share</a><p>One two three.</p>") == "One two three."


def test_licenses_urls_and_turns(spark):
    texts = [(1, "Released under the MIT License.\nAll rights reserved."), (2, None), (3, "cc by-nc 4.0, rights")]
    found = {r.doc_id: r for r in license_scan.find_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert [(p.label, p.word) for p in found[1].places] == [("mit", 3)]
    assert [b.label for b in found[1].blocks] == ["all-rights-reserved"] and [b.label for b in found[3].blocks] == ["cc-by-nc"]
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://B.a.org/x1?q", "http://a.org/y", "http://ba.org/x", "http://a.com/x", None, "a.org/x", "http://a.org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    judged = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    none = (None, "allow")
    assert judged == {0: ("a.org/x", "block"), 1: ("org/", "allow"), 2: ("org/", "allow"), 3: none, 4: none, 5: none, 6: none}
    model = transcripts.RoleModel([("User: hi?\nAssistant: hello\nmore", [2, 4, 5])] * 20)  # invented turns
    assert model.turns("User: a?\nAssistant: b\nc") == [{"role": "user", "text": "a?"}, {"role": "assistant", "text": "b\nc"}]
    assert model.turns("") == []


def test_licence_notices_are_found_in_their_wrapped_layout(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\n")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n")
    comment = "int main;\n/*\n" + "".join(f" * {line}\n *\n" for line in bsd.splitlines()) + " */\n"
    apart = "All of it.\n" + "word " * 40 + "\nrights\n" + "word " * 40 + "reserved"
    texts = [(1, f"Copyright (c) A. Nobody\n\n{mit}"), (2, bsd), (3, comment), (4, f"{mit}\n{bsd}\n{mit}"), (5, apart)]
    found = {r.doc_id: r for r in license_scan.find_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    places = {i: sorted((b.label, b.line, b.contained) for b in r.blocks) for i, r in found.items()}
    assert places == {1: [("mit", 2, 1.0)], 2: [("bsd", 0, 1.0)], 3: [("bsd", 2, 1.0)],
                      4: [("bsd", 4, 1.0), ("mit", 0, 1.0), ("mit", 7, 1.0)], 5: []}


def test_unwanted_sites_are_known_by_their_names(spark):
    # Made-up hosts; the last three are wanted.
    hosts = ["www.casino-royal.example.edu", "Poker.example", "buy-cheap-meds.example.com:80", "adult-education.example", "anti-spam.example", "essex.example"]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/a?b", "?b")] + [None, "casino"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rules = spark.createDataFrame([("example.edu", "/a", "allow")], "host string, path string, verdict string")
    judged = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, url_filter.unwanted_sites(pages)).collect()}
    expected = {i: (None, "block" if i < 12 else "allow") for i in range(len(urls))}
    assert judged == expected | {2: ("example.edu/a", "allow")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty()
    assert packing.pack_documents(none).isEmpty()
    assert quality_rules.apply_quality_rules(none, spark.createDataFrame([], "doc_id bigint, quality int")).isEmpty()


def test_parity_bitmaps_let_all_similar_sets_pass():
    random = np.random.default_rng(5)
    sets = []
    for size in (1, 5, 40, 400, 700):
        whole = np.unique(random.integers(1, 1 << 60, size, np.uint64))
        sets += [whole, whole[: -(-len(whole) * 4 // 5)], np.unique(random.integers(1, 1 << 60, size, np.uint64))]
    side = (np.array([len(s) for s in sets]), np.arange(len(sets)), [near_duplicates.parity_bitmap(s) for s in sets])
    passed = {(i, j) for i, found in near_duplicates.passing_pairs(side, side, 80) for j in found.tolist()}
    similar = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
               if i != j and 100 * near_duplicates.overlap(a, b) >= 80 * len(np.union1d(a, b))}
    assert similar and similar <= passed


def test_first_shingles_of_unlike_documents_stay_apart():
    places = np.unique(np.random.default_rng(7).integers(0, 1 << 64, 300_000, np.uint64))
    kept = near_duplicates.unpacked_places(near_duplicates.packed_places(places))
    assert len(np.unique(kept)) == len(places)
    assert np.array_equal(kept, places % np.uint64(1 << 40))
