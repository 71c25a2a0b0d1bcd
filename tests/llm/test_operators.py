"""Corpus operators on small made-up rows, against brute force, exact round trips or known answers."""

import collections
import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareline.llm import packing
from fareline.llm.decontamination import Items, _word_products, find_benchmark_items, latent_space, latent_vectors
from fareline.llm.embedding_links import similar_embeddings
from fareline.llm.graph import connected_components
from fareline.llm.html_text import extract_main_text, main_text
from fareline.llm.jaccard_groups import link_groups, similar_documents
from fareline.llm.language import predict_language, train_language
from fareline.llm.line_dedup import drop_repeated_lines, line_keep_bitmaps
from fareline.llm.passages import shared_passages
from fareline.llm.sharding import assign_shards
from fareline.llm.toxicity import score_toxicity, train_toxicity
from fareline.llm.workspace import Workspace

DOCS = "doc_id long, text string"
# Made-up words; odd texts every operator has to cope with.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "é" * 3000), (905, "a b " * 4000), (906, "same"), (907, "same")]


def made_up_text(rng, n, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng, text, share):
    return " ".join(f"x{rng.randrange(9999)}" if rng.random() < share else w for w in text.split())


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("one_task", [0, 150, 1_000_000])
def test_components_of_paths_stars_and_loops(spark, one_task):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(400, 480)] + [(7, 7)]
    edges += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)]
    frame = spark.createDataFrame(edges, "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(frame, Workspace(spark, "test"), "t", one_task).collect()}
    want = components({i for e in edges for i in e}, edges)
    assert got == {i: c for i, c in want.items() if any(i in e and e[0] != e[1] for e in edges)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [made_up_text(rng, rng.choice([1, 4, 30, 200])) for _ in range(25)]
    texts += [edited(rng, texts[rng.randrange(25)], rng.choice([0, 0.01, 0.03, 0.06])) for _ in range(120)]
    rows = list(enumerate(texts)) + ODD
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    linked = [
        (a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = {i: (len(sets[i]), c) for i, c in components(sets, linked).items()}
    frame = spark.createDataFrame([(*row, "extra") for row in rows], DOCS + ", component_id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(frame, width, percent).collect()}
    assert got == want and len(linked) > 50


def test_matrix_opens_groups_of_two_blocks_only_across(spark):
    sets = [np.arange(s, s + 20, dtype=np.uint64) for s in (0, 1, 1, 50)]
    links = link_groups(np.arange(4), np.array([0, 1, 2, 3]), np.array([1, 1, 2, 2]), sets, 80)
    assert len(links) == 2 and all((a < 2) != (b < 2) for a, b in links)


def test_lines_shared_by_many_documents_stay_in_the_last(spark):
    shared, rare = "  This made-up line is long enough to be compared. ", "another made-up line that only four documents hold"
    rows = [(i, f"own {i}\n{shared.upper() if i % 2 else shared}\n{rare if i < 4 else ''}\nshort") for i in range(9)]
    rows += [(9, f"{shared}\n{shared}"), *ODD]
    frame = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", n_dropped int")
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_repeated_lines(frame, line_keep_bitmaps(frame)).collect()}
    want = {i: (t, 0) for i, t in rows}
    for i in range(9):
        want[i] = ("\n".join(x for x in rows[i][1].split("\n") if x.strip().lower() != shared.strip().lower()), 1)
    assert got == want


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(3)
    # Made-up insults.
    rows = [(i, made_up_text(rng, 60) + (" grubbelfink " if i % 5 == 0 else " ") + made_up_text(rng, 60)) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(None, 1), (3000, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs.unionByName(spark.createDataFrame(ODD, DOCS)), model).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(1000, 1500))
    assert all(0 <= scores[i] < 0.5 for i, _ in ODD)
    unlearned = train_toxicity(docs, labels.where("toxic = 0"))
    assert score_toxicity(docs, unlearned).where("score >= 0.5").count() == 0


def test_benchmark_items_are_found_whole_and_paraphrased(spark):
    rng = random.Random(4)
    items = [(i, made_up_text(rng, 15 + i, 20000)) for i in range(30)] + [(98, None), (99, "too short")]
    docs = [(i, made_up_text(rng, 150, 20000)) for i in range(300)]
    for i in range(30):
        docs.append((1000 + i, f"{made_up_text(rng, 70, 20000)} {items[i][1]}. {made_up_text(rng, 90, 20000)}"))
        docs.append((2000 + i, f"{made_up_text(rng, 70, 20000)} {edited(rng, items[i][1], 0.1)} {made_up_text(rng, 90, 20000)}"))
    found = find_benchmark_items(spark.createDataFrame(docs + ODD, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert {(1000 + i, i) for i in range(30)} <= got
    assert len({(2000 + i, i) for i in range(30)} & got) >= 24
    assert all(doc_id in (1000 + item_id, 2000 + item_id) for doc_id, item_id in got)


def test_every_copy_of_many_benchmark_items_is_found(spark):
    rng = random.Random(14)
    items = [(i, made_up_text(rng, rng.randrange(20, 60), 20000)) for i in range(1100)]
    docs = [(i, f"{made_up_text(rng, 40, 20000)} {text} {made_up_text(rng, 40, 20000)}") for i, text in items]
    found = find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_benchmark_items_of_common_words_are_found_among_rare_words(spark):
    rng = random.Random(15)
    items = [(i, made_up_text(rng, 20, 60)) for i in range(20)]
    docs = [(i, made_up_text(rng, 30, 60)) for i in range(2000)]
    docs += [(5000 + i, f"{edited(rng, 'w ' * 60, 1)} {text} {edited(rng, 'w ' * 60, 1)}") for i, text in items]
    found = find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(5000 + i, i) for i, _ in items}


def test_latent_space_rests_on_every_passage(spark):
    """Words 200 to 299 stand in one of 60,000 passages each; the space has room for about half of their directions."""
    items = Items([1], [np.arange(8, dtype=np.int32)], [np.arange(8, dtype=np.int32)], np.arange(300, dtype=np.uint64))
    passages = spark.range(60_000).selectExpr("id as doc_id", "0L as start", "array(cast(if(id < 100, 200 + id, id % 200) as int), -1) as words")
    basis = latent_space(passages, items, np.ones(300), 1.0, Workspace(spark, "test"), "products")
    assert np.allclose(basis.T @ basis, np.eye(256), atol=1e-3)
    assert (np.linalg.norm(basis[:200], axis=1) > 0.99).all()
    assert (np.linalg.norm(basis[200:], axis=1) > 0.1).all()


def test_word_products_add_up_to_the_passages_matrix(spark):
    rng = np.random.default_rng(5)
    passages = [rng.integers(-1, 40, 30).astype(np.int32) for _ in range(500)]
    weights = rng.uniform(0.5, 3, 40)
    rows = spark.createDataFrame([(i, 0, [int(w) for w in words]) for i, words in enumerate(passages)], "doc_id long, start long, words array<int>")
    add = _word_products(weights, 2.0, 30)
    total = np.zeros((40, 40))
    for row in rows.select("words").mapInArrow(add, "word int, partners array<int>, products array<float>").collect():
        total[row["word"], row["partners"]] += row["products"]
    matrix, _ = latent_vectors(passages, weights, 2.0, np.eye(40, dtype=np.float32))
    assert np.allclose(total + total.T, matrix.T @ matrix, rtol=1e-4)


def test_shards_are_even_and_growth_moves_few_rows(spark):
    rows = spark.range(5003).selectExpr("id as doc_id", "'x' as shard")
    got = [{r["doc_id"]: (r["shard"], r["slot"]) for r in assign_shards(rows, "doc_id", n).collect()} for n in (16, 17)]
    places = collections.defaultdict(list)
    for shard, slot in got[0].values():
        places[shard].append(slot)
    assert sorted(places) == list(range(16)) and {len(s) for s in places.values()} == {312, 313}
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert sum(got[0][i][0] != got[1][i][0] for i in got[0]) < 5003 / 2
    assert assign_shards(rows.limit(0), "doc_id").count() == 0


def test_passages_shared_by_documents(spark):
    rng = random.Random(6)
    passage = made_up_text(rng, 70)
    docs = [(i, made_up_text(rng, 100)) for i in range(40)]
    docs += [(100 + i, f"{made_up_text(rng, 50)} {edited(rng, passage, 0.03 * (i % 2))} {made_up_text(rng, 50)}") for i in range(10)]
    docs += [(200, docs[0][1]), (201, made_up_text(rng, 40)), (202, docs[-1][1][:0])]
    got = shared_passages(spark.createDataFrame(docs + ODD, DOCS)).collect()
    pairs = {(r["doc_id"], r["source_id"]) for r in got}
    assert {a for a, _ in pairs} == {200, *range(101, 110)} and (200, 0) in pairs
    assert all(60 <= r["n_words"] <= 75 for r in got if r["doc_id"] < 200)


def test_second_shared_passage_after_other_words(spark):
    rng = random.Random(16)
    first, second = made_up_text(rng, 500, 20000), made_up_text(rng, 200, 20000)
    docs = [(i, f"{first} {made_up_text(rng, 100, 20000)} {second}") for i in range(2)]
    got = sorted((r["first_word"], r["n_words"]) for r in shared_passages(spark.createDataFrame(docs, DOCS)).collect())
    assert got == [(0, 500), (600, 200)]


def test_passages_with_many_changed_words(spark):
    rng = random.Random(17)
    docs = []
    for i in range(200):
        passage = made_up_text(rng, 60 if i < 100 else 100, 20000)
        changed = edited(rng, passage, 0.1 if i < 100 else 0.15)
        docs += [(2 * i + j, f"{made_up_text(rng, 50, 20000)} {text} {made_up_text(rng, 50, 20000)}") for j, text in enumerate((passage, changed))]
    found = {(r["doc_id"], r["source_id"]) for r in shared_passages(spark.createDataFrame(docs, DOCS)).collect()}
    assert found <= {(2 * i + 1, 2 * i) for i in range(200)}
    assert sum(a < 200 for a, _ in found) >= 90 and sum(a >= 200 for a, _ in found) >= 85


def test_whole_passage_whose_parts_are_in_earlier_documents(spark):
    rng = random.Random(18)
    docs = []
    for i in range(0, 200, 4):
        words = made_up_text(rng, 80, 20000).split()
        parts = (words[:45], words[-45:], words, words)
        docs += [(i + j, f"{made_up_text(rng, 50, 20000)} {' '.join(part)} {made_up_text(rng, 50, 20000)}") for j, part in enumerate(parts)]
    got = [r for r in shared_passages(spark.createDataFrame(docs, DOCS)).collect() if r["n_words"] >= 78]
    assert {(r["doc_id"], r["source_id"]) for r in got} == {(i + 3, i + 2) for i in range(0, 200, 4)}


def test_passage_barely_longer_than_its_parts_in_earlier_documents(spark):
    rng = random.Random(19)
    docs = []
    for i in range(0, 200, 4):
        words = made_up_text(rng, 54, 20000).split()
        parts = (words[:47], words[-47:], words, words)
        docs += [(i + j, f"{made_up_text(rng, 50, 20000)} {' '.join(part)} {made_up_text(rng, 50, 20000)}") for j, part in enumerate(parts)]
    found = {(r["doc_id"], r["source_id"]) for r in shared_passages(spark.createDataFrame(docs, DOCS)).collect()}
    assert found == {(i + 3, i + 2) for i in range(0, 200, 4)}


PAGE = """<html><head><title>T</title><script>x = "<p>no</p>"</script></head><body><header>Site, name</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, many.</div><div id="wrap"><article><h1>Title</h1>
<p>First&nbsp;part, with <b>bold</b>ness &amp; commas, and more text to score.<p>Second   part,<br>unclosed.</p>
<form><button>Send</button></form></article><aside>Side, bar</aside></div>
<div class="comments"><p>A reader's comment, quite long, with commas, and commas.</p></div><footer>End</footer></body>"""


def test_main_text_of_pages(spark):
    want = "Title First part, with boldness & commas, and more text to score. Second part, unclosed."
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>Only &lt;this&gt;"), (5, "</div><div")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got == {1: want, 2: "", 3: "", 4: "Only <this>", 5: ""}
    assert main_text("<nav><a>Menu</a></nav>") == ""


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="post has-comments"', 'div class="widget"', 'form action="/page"'])
def test_main_text_inside_an_element_named_like_a_side_part(wrapper):
    article = "<h1>Title</h1><p>The text of the article, with commas, and more.</p>"
    comments = f'<div class="comments">{"<p>A comment, longer than the article, with commas.</p>" * 9}</div>'
    page = f'<body><{wrapper}><nav><a>Menu</a></nav>{article}<div class="sidebar">Side</div>{{}}</{wrapper.split()[0]}><footer>End</footer></body>'
    assert main_text("<form><div>Text<br>in lines</div></form>") == "Text in lines"
    assert main_text(page.format("")) == "Title The text of the article, with commas, and more."
    assert main_text(page.format(comments)) == "Title The text of the article, with commas, and more."


@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_keeps_short_parts_of_an_article(tag):
    long = " ".join(f"<p>Part {i}, {'with many words, ' * 9}end.</p>" for i in range(9))
    for parts in (f"<section>{long}</section><section><p>Short.</p></section>", f"<div>{long}</div><p>Short.</p>"):
        text = main_text(f'<body><{tag}><h1>Title</h1>{parts}<div class="share">Share</div></{tag}><p>Outside</p></body>')
        assert text.startswith("Title Part 0") and text.endswith("end. Short.")


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[rng.integers(0, 60, 200)] + rng.normal(size=(200, 16)) * rng.choice([0, 0.1, 0.3], (200, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [(int(a), int(b)) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.95), strict=True) if a != b] + [(905, 906), (906, 905)]
    counts = collections.Counter(a for a, _ in linked)
    want = {i: (counts[i], c) for i, c in components([i for i, _ in rows + odd], linked).items()}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_embeddings(frame).collect()} == want


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    # Three made-up languages, each with its own syllables.
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ñe", "llo", "ra"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate("aa bb cc".split() * 60)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    odd = [(i, t) for i, t in ODD if i < 903] + [(908, "12 34 !")]
    tested = docs.where("doc_id >= 120").drop("lang").unionByName(spark.createDataFrame(odd, DOCS))
    got = {r["doc_id"]: r for r in predict_language(tested, train_language(docs.where("doc_id < 120"))).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[120:])
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i, _ in odd)
    assert {r["lang_pred"] for r in predict_language(tested, train_language(docs.limit(0))).collect()} == {"und"}


def test_language_with_one_repeated_text_is_learned(spark):
    rng = random.Random(9)
    # Two made-up languages; all that is known of one is a single text, copied thousands of times.
    many = [(" ".join("".join(rng.choices(["ka", "to", "mi"], k=3)) for _ in range(20)), "aa") for _ in range(50)]
    copied = "schungei ungschei eischung ungeisch schschei"
    docs = spark.createDataFrame(many + [(copied, "bb")] * 6000, "text string, lang string")
    tested = spark.createDataFrame([(copied,), ("eiungsch schungung",), (many[0][0],)], "text string")
    assert [r["lang_pred"] for r in predict_language(tested, train_language(docs)).collect()] == ["bb", "bb", "aa"]


def test_packed_tokens_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(9)
    rows = [(i, made_up_text(rng, rng.choice([3, 40, 300, 2500])) + ". It's ÉTÉ, x\x1cy <|endoftext|> İSTANBUL Σ") for i in range(60)] + ODD
    work = Workspace(spark, "test-packing")
    packed = packing.pack_pieces(work.table(packing.token_pieces(spark.createDataFrame(rows, DOCS), path), "pieces")).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows:
        pieces = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    joined = packing.packed_sequences(spark.createDataFrame(packed)).collect()
    assert sum(len(r["ids"]) for r in joined) == 4 * sum(r["length"] for r in packed)


def test_packing_plan_uses_the_histogram_up(spark):
    rng = random.Random(10)
    histogram = collections.Counter(min(2048, int(rng.lognormvariate(6, 0.9)) + 1) for _ in range(20_000))
    plan = packing.plan_patterns(histogram)
    used = collections.Counter()
    for lengths, repeats in plan:
        assert sum(lengths) <= 2048 and repeats > 0
        for length in lengths:
            used[length] += repeats
    assert used == histogram
    assert sum(n for _, n in plan) <= 1.002 * sum(k * n for k, n in histogram.items()) / 2048 + 1


def test_main_text_keeps_unquoted_attributes_and_short_closings():
    assert main_text("<p title=it's>First part.</p><p>We don't stop.</p>") == "First part. We don't stop."
    body = "<p>" + "A long, plain paragraph of the article. " * 9 + "</p>"
    menu = "<div><a href='/a'>One</a> <a href='/b'>Two</a></div>"
    for closing in ("<p>The end.</p>", "<section>The end.</section>", "<section><p>The end.</p></section>"):
        text = main_text(f"<body>{menu}<div id=page><div>{body * 3}</div>{closing}</div></body>")
        assert text.endswith("The end.") and "One" not in text


def test_short_and_capital_benchmark_items_are_found(spark):
    docs = [(1, "So, WHY IS THE SKY BLUE? Nobody asked."), (2, "why is the sea blue"), (3, "¿DÓNDE ESTÁ LA BIBLIOTECA MÁS PRÓXIMA A LA ESTACIÓN DEL NORTE?"), (4, None), (5, "is the sky")]
    items = [(1, "Why is the sky blue?"), (2, "¿Dónde está la biblioteca más próxima a la estación del norte?"), (3, "the sky"), (4, ""), (5, "The sky")]
    found = find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(1, 1, 1), (1, 3, 3), (1, 5, 3), (3, 2, 0), (5, 3, 1), (5, 5, 1)}
