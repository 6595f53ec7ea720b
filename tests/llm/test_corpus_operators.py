"""Each corpus operator against a brute-force version or an exact round trip,
and on odd rows.  All texts and values are made up for these tests."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tokenizers

from retailscope.llm import bpe, exact, leaks, private, quality, repeats, shards, simhash, tokens, toxicity, webtext
from retailscope.llm.components import connected_components

WHITE = re.compile(r"[\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{i}" for i in range(30))
TEXTS = [
    (1, f"start {PASSAGE} end"),
    (2, f"other {PASSAGE} words"),
    (3, f"other {PASSAGE}  words\n"),
    (4, None),
    (5, ""),
    (6, "  \t"),
    (7, PASSAGE + " " + PASSAGE),
    (8, "one"),
    (9, "x" * 5000 + " " + "same " * 3000),
]


def documents(spark, rows):
    """The rows with columns whose names operators also use."""
    rows = [(*row, f"p{i}", i, None) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, plain string, print int, key string")


def test_tokens_equal_the_tokenizer_library(spark):
    file = tokens.tokenizer_file()
    ours, theirs = bpe.Bpe(spark, file), tokenizers.Tokenizer.from_file(file)
    draw = random.Random(1)
    texts = [t for _, t in TEXTS] + ["Don't WE'LL", "ΑΣ ΣΑΣ", "<|startoftext|>a<|endoftext|>", "aaaaaaa ababab é½²漢字😀!!"]
    texts += ["".join(draw.choice("abTh é.,!?12\n'ßñ") for _ in range(60)) for _ in range(200)]
    df = documents(spark, list(enumerate(texts)))
    rows = df.select("doc_id", ours.encode("text").alias("t"), ours.round_trip("text").alias("both")).withColumn("d", ours.decode("t")).collect()
    for row in rows:
        ids = theirs.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.t, "<u4").tolist() == ids
        assert row.d == theirs.decode(ids, skip_special_tokens=False)
        assert tuple(row.both) == (row.t, row.d)


def test_every_character_is_split_as_by_the_tokenizer_library():
    file = tokens.tokenizer_file()
    with open(file, encoding="utf-8") as content:
        ours, theirs = bpe.Vocabulary(content.read()), tokenizers.Tokenizer.from_file(file)
    starts = [*range(0x80, 0x3400), *range(0xA000, 0xAC00), *range(0xD7A0, 0xD800), *range(0xF900, 0x20000), *range(0x20000, 0x110000, 97)]
    texts = [f"ab{chr(c)}cd {chr(c)}1" for c in starts]
    for got, expected in zip(ours.encode(texts, {}), theirs.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(got, "<u4").tolist() == expected.ids


def test_executors_need_not_have_the_package(tmp_path):
    """Run where only the driver finds the package."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = tmp_path / "job.py"
    script.write_text(
        f"import sys; sys.path.insert(0, {root!r})\n"
        "from retailscope.llm import language, periods, tokens\n"
        "from retailscope.session import local_session\n"
        "df = local_session(cores=1).createDataFrame([(1, 'a b c')], 'doc_id long, text string')\n"
        f"print('tokens', tokens.encoded(df, {tokens.tokenizer_file()!r}).first().decoded)\n"
        "print('runs', periods.periodic_runs(df).first().n_words)\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "runs 3" in done.stdout, done.stderr[-2000:]


def test_repeated_passages_equal_a_plain_scan(spark):
    seen, expected = set(), {}
    for doc, text in TEXTS:
        words = (text or "").split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        expected[doc] = " ".join(w for w, k in zip(words, keep, strict=True) if k)
    got = repeats.remove_repeats(documents(spark, TEXTS)).collect()
    assert {r.doc_id: r.kept for r in got} == expected
    assert all(r.n_words - r.n_removed == len(r.kept.split()) for r in got)


def test_frequent_phrases_are_spread_by_the_words_beside_them(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ONE_IN", 1)
    draw, phrase = random.Random(5), " ".join(f"p{i}" for i in range(12))
    some = lambda count: " ".join(f"r{draw.randrange(10**6)}" for _ in range(count))
    texts = [f"{some(15)} {phrase} {some(15)}" for _ in range(200)]
    texts += [f"{some(3)} {text}" for text in texts[:40]] + [f"{phrase} {phrase} {some(4)}"] * 3
    df = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    frequent = repeats.frequent_kmers(df, 20)
    assert 0 < len(frequent) <= 8

    def largest(avoided):
        batch = pa.RecordBatch.from_pydict({"doc": list(range(200)), "text": texts[:200]})
        paths = pa.Table.from_batches(repeats.paths_of(batch, 20, avoided)).filter(pc.field("windows").is_valid())
        return max(paths.group_by("key").aggregate([("doc", "count")])["doc_count"].to_pylist())

    assert largest(np.zeros(0, np.uint64)) > 100 and largest(frequent) < 10
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        words, gone = text.split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[doc] = len(gone)
    got = repeats.remove_repeats(df.withColumnRenamed("doc", "doc_id")).collect()
    assert {r.doc_id: r.n_removed for r in got} == expected


def test_exact_groups(spark):
    rows = TEXTS + [(10, "a b"), (11, "a  b"), (12, "ab"), (None, "one")]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[WHITE.sub("", text or "")].append((-len(text or ""), doc is not None, doc))
    got = exact.exact_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for members in groups.values():
        for _, _, doc in members:
            row = next(r for r in got if r.doc_id == doc)
            assert (row.keep_id, row.group_size) == (min(members)[2], len(members))
    kept = exact.keep_one_per_text(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "plain", "print", "key"]
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept or r.doc_id is None}


@pytest.mark.parametrize("top", [2**64 - 1, 2**30, 4000])
def test_golomb_codes_round_trip(top):
    values = np.unique(np.random.default_rng(0).integers(0, top, 1500, dtype=np.uint64))
    assert (exact.golomb_decode(*exact.golomb_encode(values), len(values)) == values).all()


def test_shards_are_balanced_and_numbered(spark):
    draw = random.Random(2)
    rows = [(i, "z" * draw.randrange(400)) for i in range(500)] + [(501, None), (None, "zz"), (3, "zz")]
    got = shards.balanced_shards(documents(spark, rows), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and sizes.max() - sizes.min() <= 600
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert (got.groupby(["size", "text_crc32"])["shard"].nunique() == 1).all()


def test_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_near_links_connect_what_brute_force_connects(spark):
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(60)]
    values += [v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values[:40] for _ in range(3)] + [0, 3, 7]
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    prints = spark.createDataFrame([(simhash.signed(v),) for v in values], "print long")
    got = {r.node: r.root for r in connected_components(simhash.near_links(prints)).collect()}
    group = {v: got.get(simhash.signed(v), simhash.signed(v)) for v in parent}
    assert all((group[a] == group[b]) == (root(a) == root(b)) for a in parent for b in parent)


def test_near_groups_on_odd_rows(spark):
    rows = {r.doc_id: r for r in simhash.near_groups(documents(spark, TEXTS)).collect()}
    assert rows[4].print == rows[5].print == rows[6].print == 0
    assert rows[4].component_id == rows[6].component_id == 4
    assert rows[2].component_id == rows[3].component_id == 2


def test_leaks_with_other_numbers_and_names(spark):
    item = "if the driver called Anna walks 12 km in 3 hours how far does the friend of Anna walk in 9 hours"
    changed = item.replace("Anna", "Berta").replace("12", "40").replace("3 hours", "5 hours")
    mixed = changed.replace("friend of Berta", "friend of Clara")
    docs = [(1, f"before it. {item} and after"), (2, f"before {changed}"), (3, f"before {mixed}"), (4, None), (5, "nothing of it")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short"), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.leaked_items(documents(spark, docs), bench).collect()}
    assert got == {(1, 7), (2, 7)}
    assert [r.doc_id for r in leaks.drop_leaks(documents(spark, docs), bench).orderBy("doc_id").collect()] == [3, 4, 5]


def test_leaks_in_edited_copies(spark):
    words = [f"w{chr(97 + i)}" for i in range(26)]
    item = " ".join([*words[:8], "5", *words[8:18], "5", *words[18:], "then", "12"])
    inserted = item.replace("wm", "wm really")
    renumbered = inserted.replace("5", "7")
    mixed = inserted.replace("5", "7", 1)
    docs = [(1, inserted), (2, renumbered), (3, mixed), (4, item.removesuffix(" then 12") + " 5 others")]
    docs += [(5, f"{renumbered} and again {inserted}"), (6, f"{mixed} and {words[0]}")]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: (r.shared, r.windows) for r in leaks.leaked_items(documents(spark, docs), bench).collect()}
    assert got == {1: (22, 26), 2: (22, 26), 4: (24, 26), 5: (22, 26)}


def test_leaks_with_names_that_begin_a_sentence(spark):
    item = "Tom has 3 apples and 5 pears. Tom buys 4 more apples at the market and gives 2 pears to his sister. How many apples and pears does Tom have now?"
    again = item.replace("Tom", "Anna").replace("3", "6")
    mixed = again.replace("Anna buys", "Berta buys")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = [(1, item), (2, f"so: {again}"), (3, mixed), (4, f"and then {item}"), (5, item.upper()), (6, item.lower())]
    got = {r.doc_id for r in leaks.leaked_items(documents(spark, docs), bench).collect()}
    assert got == {1, 2, 4, 5, 6}


def test_runs_of_numbers_meet_only_after_other_windows(spark):
    item = "continue the row of numbers 2 4 8 16 32 64 128 and explain the rule that you found in it"
    other = item.replace("2 4 8 16 32 64 128", "3 6 12 24 48 96 192")
    numbers = " ".join(str(i % 977) for i in range(10000))
    bench = spark.createDataFrame([(7, item), (8, "11 12 13 14 15 16 17 18")], "item_id long, text string")
    docs = documents(spark, [(1, item), (2, other), (3, numbers), (4, "21 22 23 24 25 26 27 28"), (5, other.replace("24 48", "24 x 48"))])
    got = {(r.doc_id, r.item_id): (r.shared, r.windows) for r in leaks.leaked_items(docs, bench).collect()}
    assert got == {(1, 7): (17, 17), (2, 7): (17, 17), (3, 8): (4, 4)}
    items = leaks.template_windows(bench, "item_id", 5)
    met = leaks.template_windows(docs.where("doc_id = 3"), "doc_id", 5).join(items, "hash").count()
    assert met < 100


def test_surrogates_keep_type_and_identity(spark):
    text = "Mrs Anna Miller (anna.m@mail.example.com, 10.20.30.40) met Mr Miller. Card 4952935900253052."
    docs = [(1, text), (2, "write to anna.m@mail.example.com"), (3, None), (4, "version 2.0 of the text"), (4, "Mr Miller")]
    got = private.replace_personal(documents(spark, docs), "key").collect()
    new = {(r.doc_id, r.n_replaced): r.text for r in got}
    assert new[3, 0] is None and new[4, 0] == docs[3][1]
    assert not any(old in new[1, 6] for old in ("Anna", "Miller", "anna.m", "10.20.30.40", "4952935900253052"))
    surname = re.match(r"Mrs \w+na (\w+sen) \(", new[1, 6])[1]
    assert f"met Mr {surname}." in new[1, 6] and new[4, 1] == f"Mr {surname}"
    assert new[2, 1].split()[-1] in new[1, 6]


def test_surrogates_of_secrets_without_cased_letters(spark):
    # invented secrets
    secrets = ["********", "密码密码密码", "p@ssword", "!?!?!?", "+12-***", *(f"{i}*****" for i in range(10))]
    docs = [(i, f"password: {secret}") for i, secret in enumerate(secrets)]
    new = {r.doc_id: r.text.removeprefix("password: ") for r in private.replace_personal(documents(spark, docs), "key").collect()}
    assert len(set(new.values())) == len(secrets) and not set(new.values()) & set(secrets)
    assert re.fullmatch("[a-z]{8}", new[0]) and re.fullmatch("[a-z]{6}", new[1])


def test_surrogates_of_whole_names_and_later_mentions(spark):
    # invented persons
    texts = {
        "Yesterday Priya Sharma came. Sharma's car broke.": "Yesterday {} {} came. {}'s car broke.",
        "Ask Dr Ahmed Hassan or Prof. Dr. Uli Ott.": "Ask Dr {} {} or Prof. Dr. {} {}.",
        "Maria Garcia Lopez and Anna de la Cruz": "{} {} {} and {} de la {}",
        "Here Anna Miller spoke. Later Miller left New York, and Anna stayed.": "Here {} {} spoke. Later {} left New York, and {} stayed.",
        "But Quirin Zabel said no. My name is Odalys O'Brien.": "But {} {} said no. My name is {} {}.",
        "The United States and New York are places.": "The United States and New York are places.",
        "Long Run " * 20000: "Long Run " * 20000,
    }
    got = private.replace_personal(documents(spark, list(enumerate(texts))), "key").collect()
    for row, (text, form) in zip(sorted(got), texts.items(), strict=True):
        pattern = re.escape(form).replace(r"\{\}", "([A-Z][a-z]+)")
        old, new = re.fullmatch(pattern.replace("[a-z]+", "[A-Za-z']+?"), text), re.fullmatch(pattern, row.text)
        assert new, row.text
        pairs = set(zip(old.groups(), new.groups(), strict=True))
        assert all(a != b for a, b in pairs) and len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_places_and_institutions_keep_their_names(spark):
    same = [
        "Yesterday Supreme Court said no. The Court sat.", "Later New York added a law. New ideas came.", "Google Cloud told us.",
        "Contact Customer Service now.", "pages 100-1200",
    ]
    # an invented person and number
    docs = list(enumerate([*same, "But Quirin Zabel said: call 555-1234."]))
    got = {r.doc_id: (r.n_replaced, r.text) for r in private.replace_personal(documents(spark, docs), "key").collect()}
    assert [got[i] for i in range(len(same))] == [(0, text) for text in same]
    assert got[5][0] == 3 and re.fullmatch(r"But [A-Z]\w+ [A-Z]\w+ said: call \d{3}-\d{4}\.", got[5][1]) and "555-1234" not in got[5][1]


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu</nav><div class='cookie-notice'>x</div>"
        "<article><h1>Head &amp; more</h1><p>One\n two<br>three<p><b>Bold &copy; </b>text</p><div id=comments><div>c</div>said</div></article>"
        "<footer>f</footer></body></html>"
    )
    plain = [f"<div>all pages of this host begin with these ten words</div><p>{i} is the number of my own text</p>" for i in range(3)]
    rows = [(1, "http://a/1", page), (2, None, None), (3, "http://a/3", "<article><p>cut of")]
    rows += [(10 + i, f"http://b/{i}", p) for i, p in enumerate(plain)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in webtext.main_text(df).collect()}
    assert got[1] == "Head & more\nOne two three\nBold © text"
    assert got[2] == "" and got[3] == "cut of"
    assert [got[10 + i] for i in range(3)] == [f"{i} is the number of my own text" for i in range(3)]


@pytest.mark.parametrize(
    "start",
    [
        "<main class='no-sidebar'>",
        "<main class=has-sidebar>",
        "<article class='post comments-open'>",
        "<article class='search'>",
        "<div class='page with-sidebar'><main id=search><article>",
    ],
)
def test_labels_do_not_hide_the_article(start):
    rest = "<p>text</p><div class='sidebar left'>x</div><ol id=comment-list>y</ol><article class=comment>z</article>"
    assert webtext.page_blocks(start + rest.replace("<article", "<article" if "<article" in start else "<div")) == ["text"]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<form id=f><article><p>text</p></article><input></form>", ["text"]),
        ("<form><h1>Head</h1><p>text</p></form>", ["Head", "text"]),
        ("<form>Name <input></form><p>text</p>", ["text"]),
        ("<article><p>a<p class=ad>buy<p>b</article>", ["a", "b"]),
        ("<article><ul><li>a<li class=share>us<li>b</ul>c</article>", ["a", "b", "c"]),
        ("<article><div><div class=ad>buy</div>a</article>", ["a"]),
        ("<div><div class=ad>buy</div><p>a</p></div>", ["a"]),
        ("<div><nav>menu<article><p>a</article></div>", ["a"]),
        ("<nav>menu<p>a</p>", ["menu", "a"]),
        ("<article><h2 id='related-work'>a</h2><section id='search-algorithms'>b</section><p class='notice-period'>c</article>", ["a", "b", "c"]),
        ("<article><h2 id=search>a</h2><p data-id='share'>b</p><div id=comments>c</div></article>", ["a", "b"]),
        ("<article>a<svg/> b<svg><text>c</text></svg></article>", ["a b"]),
        ("<article><p>a</p></div></span>b</article>c", ["a", "b"]),
        ("<main><p>a</p><aside><article>teaser</article></aside></main>", ["a"]),
        ("<aside><article>teaser</article></aside><p>a</p>", ["a"]),
        ("<article><table><tr><td class=ad>buy<td>a<tr><td>b</table></article>", ["a", "b"]),
    ],
)
def test_markup_that_keeps_or_ends_the_article(html, blocks):
    assert webtext.page_blocks(html) == blocks


def test_repeats_across_a_host(spark):
    story = " ".join(f"s{i}" for i in range(40))
    menu = "these nine words stand at the top of every page"
    pages = [f"<p>{menu}</p><p>{story}</p>"] * 2 + [f"<p>{menu}</p><p>{i} " + " ".join(f"o{i}x{j}" for j in range(20)) + "</p>" for i in range(3)]
    quoted = pages[2].replace("o0x5", f"o0x5 {story}")
    rows = [(i, f"http://h/{i}", p) for i, p in enumerate([*pages, quoted])] + [(9, "http://two/1", pages[0]), (10, "http://two/2", pages[2])]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in webtext.main_text(df).collect()}
    assert got[0] == got[1] == story  # one article under two addresses, quoted on a third
    assert story in got[5] and not any(menu in got[i] for i in range(6))
    assert got[9] == f"{menu}\n{story}"  # two pages do not tell what is boilerplate


def test_repeats_within_articles(spark):
    notice = "Sign up for our weekly letter and never miss a story"
    own = [" ".join(f"a{i}x{j}" for j in range(30)) for i in range(6)]
    quote = "these ten words are quoted by two of the articles"
    pages = [f"<article><p>{text}</p><p>{notice}</p>{f'<p>{quote}</p>' if i < 2 else ''}</article>" for i, text in enumerate(own)]
    versions = [f"<article><p>{own[0]}</p><p>{own[1]}</p><p>version {i}</p></article>" for i in range(4)]
    rows = [(i, f"http://h/{i}", p) for i, p in enumerate(pages)] + [(10 + i, f"http://v/{i}", p) for i, p in enumerate(versions)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in webtext.main_text(df).collect()}
    assert [got[i] for i in range(6)] == [f"{text}\n{quote}" if i < 2 else text for i, text in enumerate(own)]
    assert [got[10 + i] for i in range(4)] == [f"{own[0]}\n{own[1]}\nversion {i}" for i in range(4)]


def test_suffixes_are_ranked_by_their_first_words():
    words = np.random.default_rng(3).integers(0, 2, 500)
    suffixes = [tuple(words[i : i + webtext.SHARED]) for i in range(len(words) - webtext.SHARED + 1)]
    places = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    assert webtext.suffix_ranks(words).tolist() == [places[suffix] for suffix in suffixes]


def test_classifiers_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for query, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)):
        rows = query(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
        assert (rows["predicted"] == rows[label]).mean() >= least


def test_scores_of_odd_texts():
    model = quality.Embeddings(epochs=1).fit(["good text", "###"], np.array([1, 0]))
    scores = quality.text_scores(pa.array([None, "", "a", "b" * 9000]), *model.margins())
    assert ((scores >= 0) & (scores <= 1)).all()
    assert toxicity.text_scores(["", "a b"], np.zeros(toxicity.CLASSES**3)).tolist() == [-np.inf, 0]


@pytest.mark.parametrize("sample", [[], [("fine words", 0)], [("bad words", 1)], [("", 1), (" ", 1), ("fine", 0)]])
def test_toxicity_without_toxic_examples_keeps_all(spark, sample):
    scorer = toxicity.toxicity_scorer(spark, pd.DataFrame(sample, columns=["text", "label"]))
    docs = documents(spark, TEXTS)
    assert {r.s for r in docs.select(scorer("text").alias("s")).collect()} == {0.0}
    assert toxicity.drop_toxic(docs, scorer).count() == len(TEXTS)


def test_long_texts_are_scored_in_pieces(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 50)
    text = " ".join(["word", "x", "y", "longer"] * 40)
    parts = list(toxicity.pieces(text))
    assert len(parts) > 10 and "".join(parts) == text and not any(p.rstrip().endswith(("x", "y")) for p in parts[:-1])
    weights = np.random.default_rng(1).normal(size=toxicity.CLASSES**3)
    assert np.allclose(max(toxicity.text_scores([p], weights)[0] for p in parts), toxicity.text_scores([text], weights)[0])


def test_empty_tables(spark):
    empty = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (
        repeats.remove_repeats(empty),
        exact.exact_groups(empty),
        shards.balanced_shards(empty),
        simhash.near_groups(empty),
        leaks.leaked_items(empty, bench),
        private.replace_personal(empty, "key"),
        tokens.encoded(empty),
        webtext.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
