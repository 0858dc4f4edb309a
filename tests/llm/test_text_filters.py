"""Row-wise corpus operators against plain Python on small made-up rows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from spendlake.llm import contamination, licenses, toxicity
from spendlake.llm.page_text import extract_pages, main_text

LONG = "word " * 30_000


def documents(spark, texts, extra="score"):
    """Rows with an extra column whose name an operator's result also has."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {extra} string")


def test_license_names_are_counted_in_place(spark):
    texts = [
        None,
        "",
        "MIT License",
        "cc-by, CC BY cc by; mit/license",
        "the GNU General Public License or the Apache License",
        "gnu general private license",
        "apache apache license license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        LONG + "apache license",
        "émit license",
    ]
    names = {n.words: n.label for n in licenses.NAMES}
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        found = [(k, label) for name, label in names.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
        starts = [k for k, _ in found]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
    assert got[7].labels == "mit" and got[7].base_labels == "" and got[7].score == 1.0


#: Each licence as files write it, and all labels that the text gets.
LICENCE_TEXTS = {
    "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "gpl,gpl-2.0",
    "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl,gpl-3.0",
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "lgpl,lgpl-2.1",
    "GNU Lesser General Public License, version 3": "lgpl,lgpl-3.0",
    "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007": "agpl,agpl-3.0",
    "under the GNU Free Documentation License": "gfdl",
    "The Apache Software License, Version 1.1": "apache-1.1",
    "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
    "Mozilla Public License Version 1.1": "mpl,mpl-1.1",
    "Mozilla Public License Version 2.0": "mpl,mpl-2.0",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl,mpl-2.0",
    "Eclipse Public License - v 1.0": "epl-1.0",
    "Eclipse Public License - v 2.0": "epl-2.0",
    "Common Public License Version 1.0": "cpl-1.0",
    "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL)": "cddl",
    "European Union Public Licence v. 1.2": "eupl-1.2",
    "The Artistic License 2.0": "artistic-2.0",
    "Boost Software License - Version 1.0 - August 17th, 2003": "bsl-1.0",
    "SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007": "ofl-1.1",
    "Academic Free License version 3.0": "afl-3.0",
    "Open Software License version 3.0": "osl-3.0",
    "Universal Permissive License, Version 1.0": "upl-1.0",
    "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2": "psf-2.0",
    "Microsoft Public License (Ms-PL)": "ms-pl",
    "Open Data Commons Open Database License (ODbL)": "odbl",
    "CC0 1.0 Universal": "cc0-1.0",
    "Creative Commons Attribution 3.0 Unported": "cc-by-3.0",
    "Creative Commons Attribution 4.0 International": "cc-by,cc-by-4.0",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
    "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc-4.0",
    "Creative Commons Attribution-NoDerivatives 4.0 International": "cc-by-nd-4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this program": "mit",
    "you may not use this file except in compliance with the License.": "apache",
    "Redistribution and use in source and binary forms, with or without changes, are permitted": "bsd",
    "may be used to endorse or promote products derived from this software without written permission": "bsd-3-clause",
    "All advertising materials mentioning features or use of this software must display this": "bsd-4-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "for any purpose, without fee, and without a written agreement is hereby granted": "postgresql",
    "Altered source versions must be plainly marked as such, and must not be sold": "zlib",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "a public license of the open software foundation, version 2.0": "",
}


def test_every_licence_is_told_from_the_others(spark):
    texts = list(LICENCE_TEXTS)
    found = licenses.scan_licenses(documents(spark, texts + ["\n".join(texts)])).collect()
    labels = {r.doc_id: r.labels for r in found}
    assert {t: labels[i] for i, t in enumerate(texts)} == LICENCE_TEXTS
    every = {t.label for t in (*licenses.NAMES, *licenses.NOTICES)}
    assert set(labels[len(texts)].split(",")) == every == {x for v in LICENCE_TEXTS.values() for x in v.split(",") if x}


def test_benchmark_passages_survive_substitutions(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(3_000)]
    item = [str(w) for w in rng.choice(vocabulary, 30)]
    other = [str(w) for w in rng.choice(vocabulary, 200)]
    changed = [w if i % 7 != 3 else "changed" for i, w in enumerate(item)]
    scrambled = [w if i % 2 else "changed" for i, w in enumerate(item)]
    texts = [None, "", " ".join(other), " ".join(other[:50] + item + other[50:]), " ".join(changed), " ".join(scrambled), " ".join(item[5:20]), LONG + " ".join(item)]
    docs = documents(spark, texts, "overlap")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short"), (1, " ".join(item))], "item_id bigint, text string")
    for block_words in (contamination.BLOCK_WORDS, 10):
        found = contamination.benchmark_overlaps(docs, benchmark, block_words=block_words).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (4, 1), (6, 1), (7, 1)}
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 5]
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_passages_are_found_wherever_words_were_replaced(spark):
    items, texts, want = [], [], set()

    def add(item, places):
        texts.append(" ".join("changed" if i in places else w for i, w in enumerate(item)))

    for length in (*range(1, 15), 40):
        item = [f"item{length}word{i}" for i in range(length)]
        items.append((length, " ".join(item)))
        may_differ = min(length // 5, 2)
        # In the longest item, two neighbouring words are replaced after every six.
        for places in combinations(range(length), may_differ) if length < 40 else [[i for i in range(length) if i % 8 > 5]]:
            want.add((len(texts), length))
            add(item, places)
        if length < 14:
            add(item, range(may_differ + 1))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    plain = [f"plain{i}" for i in range(300)]
    insults = ["blockhead", "nitwit", "dunce"]  # made up for the test
    rows = []
    for i in range(1_500):
        toxic = int(i % 5 == 0)
        words = [str(w) for w in rng.choice(plain, 40)] + ([str(rng.choice(insults))] * 2 if toxic else [])
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    odd = spark.createDataFrame([(None, None, None), (9_001, "", None), (9_002, LONG, None)], table.schema)
    docs, labels = table.unionByName(odd), table.unionByName(odd).select("doc_id", "toxic")
    got = toxicity.score_toxicity(docs, labels).collect()
    truth = {i: t for i, _, t in rows}
    held_out = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(got) == len(rows) + 3 and len(held_out) > 300
    assert np.mean([r.predicted == truth[r.doc_id] for r in held_out]) > 0.98
    assert all(0 <= r.score <= 1 for r in got)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 1_150 < kept.count() < 1_250
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_interactions_outweigh_single_terms():
    """Neither word tells by itself, only both together do."""
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for _ in range(3_000):
        a, b = (int(x) for x in rng.integers(0, 2, 2))
        texts.append(toxicity.term_buckets(" ".join(["left"] * a + ["right"] * b + [f"p{rng.integers(40)}x"])))
        labels.append(float(a and b))
    model = toxicity.fit(texts, np.array(labels))
    alone, both = (model.score(toxicity.term_buckets(t)) for t in ("left", "left right"))
    assert both > 0.7 > 0.3 > alone


def test_pair_sums_equal_a_double_loop():
    rng = np.random.default_rng(3)
    model = toxicity.FactorizationMachine(-0.4, rng.normal(size=50), rng.normal(size=(50, 4)))
    texts = [np.sort(rng.choice(50, n, replace=False)) for n in (1, 2, 5, 30)]
    odds, _ = model.raw(np.concatenate(texts), np.cumsum([0, *map(len, texts)])[:-1])
    for found, terms in zip(odds, texts):
        pairs = sum(float(model.vectors[a] @ model.vectors[b]) for a, b in combinations(terms, 2))
        assert found == pytest.approx(model.bias + sum(model.weights[t] for t in terms) + pairs)


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><header>Site name</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this now.</div>
<article><header><h1>A  title &amp; more</h1></header><p>Short.<p>The text of the page is in here, and it has <b>some</b>
<a href="x">links</a> in it, as it should be for the test.</p><aside>Related</aside><form>Name <input></form>
<div id="comments"><p>This is what a reader had to say about the text, and it is long enough to be judged.</p></div></article>
<footer>&copy; nobody</footer>"""


def test_main_text_of_pages(spark):
    want = "A title & more\nShort.\nThe text of the page is in here, and it has some links in it, as it should be for the test."
    assert main_text(PAGE) == want
    bare = "<div><a href=1>One</a> <a href=2>Two</a></div><p>" + "It is the text that we are here for, and there is more of it. " * 3 + "<p>End."
    assert main_text(bare).startswith("It is the text") and main_text(bare).endswith("\nEnd.")
    assert main_text("no markup <") == "no markup <" and main_text("<p class='x") == ""
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (None, None, None, 1), (2, "u", "", 2)], "page_id bigint, url string, html string, text int")
    assert {(r.page_id, r.url, r.text, r.n_chars) for r in extract_pages(pages).collect()} == {(1, "u", want, len(want)), (None, None, "", 0), (2, "u", "", 0)}
    assert len(main_text("<div>" * 2_000 + LONG)) == len(LONG) - 1


MENU = '<nav><a href="/">Home</a></nav>'
FOOT = "<footer>Nobody, 2020</footer>"
RUNNING = "It is the text that we are here for, and there is more of it in the next lines."


def test_undecided_text_does_not_follow_menus_and_footers():
    russian = "Этот текст написан по-русски, и в нём достаточно слов, чтобы занять больше одной строки."
    for texts in ([russian] * 2, ["One short line.", "Another one."], ["A headline", "By someone", RUNNING, "The end.", "Really."]):
        body = "".join(f"<p>{t}</p>" for t in texts)
        assert main_text(MENU + body + FOOT) == "\n".join(texts)
    assert main_text(f"<div><a href=1>One</a> <a href=2>Two</a></div><p>{russian}</p><p>Конец.</p>{FOOT}") == f"{russian}\nКонец."


def test_names_of_wrappers_do_not_drop_the_text():
    side = f'<div class="sidebar"><p>{RUNNING}</p></div><div class="site-footer">Nobody</div>'
    for name in ("content-sidebar-wrap", "page has-sidebar"):
        for body in (f"<p>{RUNNING}</p><p>End.</p>", f"<article><p>{RUNNING}</p><p>End.</p></article>", f"<main><p>{RUNNING}</p>End.</main>"):
            assert main_text(f'{MENU}<div class="{name}">{body}{side}</div>{FOOT}') == RUNNING + "\nEnd."
    assert main_text(f'<div class="sidebar-right"><main>{RUNNING}</main></div>') == RUNNING
    assert main_text(f'<div class="widget"><p>{RUNNING}</p></div>{FOOT}') == RUNNING


def test_text_outside_article_elements_is_kept():
    cards = '<article><a href="1">Read this next</a></article><article><a href="2">And this</a></article>'
    assert main_text(f"{MENU}<div><p>{RUNNING}</p><p>End.</p></div>{cards}{FOOT}").startswith(RUNNING + "\nEnd.")


def brute_overlap(doc, item, window=13):
    """The largest share of equal words of any stretch of ``item`` over any place of ``doc``."""
    length = min(window, len(item))
    if not length:
        return 0
    at = {i: w for i, w in enumerate(doc)}
    runs = ([at.get(i + shift) == w for i, w in enumerate(item)] for shift in range(-len(item), len(doc)))
    return max((sum(run[i : i + length]) for run in runs for i in range(len(item) - length + 1)), default=0) / length


def test_overlaps_equal_brute_force_on_random_texts(spark):
    rng = random.Random(4)

    def changed(words, share):
        return [w if rng.random() > share else rng.choice("abcdefgh") for w in words]

    items = [[rng.choice("abcdefghijkl") for _ in range(n)] for n in (1, 4, 6, 9, 12, 13, 14, 40, 62, 63, 64, 113, 200)]
    items.append(items[-1][:80] + items[5])
    docs = [[rng.choice("mnopq") for _ in range(rng.randrange(9))] for _ in range(60)]
    for doc in docs:
        item = rng.choice(items)
        start = rng.randrange(len(item))
        doc += changed(item[start : start + rng.choice((8, 13, 30))], rng.choice((0, 0.1, 0.2))) + ["z"]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id bigint, text string")
    expected = {(d, i): o for d, doc in enumerate(docs) for i, item in enumerate(items) if (o := brute_overlap(doc, item)) >= 0.8}
    for block_words in (contamination.BLOCK_WORDS, 100):
        found = {(r.doc_id, r.item_id): r.overlap for r in contamination.benchmark_overlaps(table, benchmark, block_words=block_words).collect()}
        assert found == pytest.approx(expected) and len(expected) > 40


def test_everyday_phrases_drop_no_documents(spark):
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "What is two and two?")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "say yes to it"), (2, "so what is two and two")], "doc_id bigint, text string")
    assert contamination.benchmark_overlaps(docs, benchmark).count() == 2
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()] == [1]


def test_no_rows_in_any_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string, toxic int")
    assert contamination.benchmark_overlaps(empty, empty).collect() == []
    assert licenses.scan_licenses(empty).collect() == []
    assert toxicity.score_toxicity(empty, empty).collect() == []


SENTENCE = "The council said that it would not be able to pay for the repairs of the bridge in the coming year."


@pytest.mark.parametrize(
    "part, text",
    [
        (f"<h1><a href=x>{'Headline ' * 12}</a></h1>", ("Headline " * 12).strip()),
        (f"<ul><li><a>{'linked item ' * 8}</a></li><li>Short one</li></ul>", ("linked item " * 8).strip() + "\nShort one"),
        ('<div class="share-price">12.50</div>', "12.50"),
        ('<p class="notice-period">Two months</p>', "Two months"),
        ('<p class="social">Ok so</p>', "Ok so"),
        ('<h2 class="form">Form</h2>', "Form"),
        ("<menu><li>Soup</li></menu>", "Soup"),
        ("<script src=https://a.b/js/>var a=1;</script>", None),
        (f'<div class="comments"><p>{SENTENCE}</p></div>', None),
        ('<div class="share-this"><a>Tweet</a> <a>Pin</a></div>', None),
        ('<menu class="tools"><li><a>Print</a></li></menu>', None),
    ],
)
def test_parts_of_an_article(part, text):
    page = f"<body><nav><a>Home</a></nav><article><p>{SENTENCE}</p>{part}<p>{SENTENCE}</p></article></body>"
    assert main_text(page).split("\n") == [SENTENCE, *(text.split("\n") if text else []), SENTENCE]
