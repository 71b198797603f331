"""The text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, the insults and broken pages too.
"""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from matchstats.llm import archives, main_text, piece_coding, token_counts
from matchstats.llm.components import connected_components
from matchstats.llm.decontaminate import contamination_report, drop_contaminated, find_benchmark_passages
from matchstats.llm.languages import fold, identify_languages, keep_identified, learn_profiles
from matchstats.llm.shared import Workspace
from matchstats.llm.similar_documents import keep_one_of_each_group, link_similar_documents
from matchstats.llm.similar_lines import drop_repeated_lines
from matchstats.llm.similar_vectors import link_similar_vectors
from matchstats.llm.toxicity import learn_toxicity, score_toxicity

ODD_TEXTS = [None, "", " \n\t ", "a", "İß ﬁ 日本語 😀​", "\x00\x1c\x85\xa0", "x" * 50_000, "word " * 20_000, "   " * 500 + "end ", "<|endoftext|>"]
DOCS = "doc_id long, text string, lang string, n_words long, score string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with repeated rows' texts, nulls, and columns named like those that operators add."""
    return spark.createDataFrame([(k, t, None, None, "mine") for k, t in enumerate(ODD_TEXTS * 2)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_groups(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = words_of(text)
        sets[doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] | sets[b])
            if a < b and both and 100 * len(sets[a] & sets[b]) >= percent * both and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def near_copies(rng, n):
    vocabulary = [f"w{k}" for k in range(300)]
    rows, bases = [], [[vocabulary[i] for i in rng.integers(0, 300, 60)] for _ in range(4)]
    for k in range(n):
        words = list(bases[k % 4])
        for place in rng.integers(0, 60, rng.integers(0, 6)):
            words[place] = vocabulary[rng.integers(0, 300)]
        rows.append((k, " ".join(words)))
    return rows


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_match_brute_force(spark, size, percent):
    rows = near_copies(np.random.default_rng(size), 120) + [(1000 + k, t) for k, t in enumerate([None, "", " ", "a b", "A  b", "a", "a b c"])]
    found = link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, size, percent)


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(10), 10, 11, 12])
    assert link_similar_documents(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 102), (102, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component_id for r in connected_components(links, Workspace(spark), "chain").collect()}
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in (100, 101, 102)}


def test_contamination_matches_brute_force(spark):
    items = [("b1", "One two three four five six seven eight nine ten eleven"), ("b2", "tiny item"), ("b3", None), ("b4", "!!")]
    texts = ["x one, two three FOUR five six seven eight nine ten y", "a tiny item. Tiny ITEM", "one two three four five", None, "eleven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = {r.doc_id: r for r in contamination_report(docs, benchmark).collect()}
    assert [rows[k].n_hit for k in range(5)] == [10, 4, 0, 0, 0]
    assert [rows[k].n_words for k in range(5)] == [12, 5, 5, 0, 1]
    assert rows[0].items_sha256 == hashlib.sha256(b"b1").hexdigest() and rows[2].items_sha256 == hashlib.sha256(b"").hexdigest()
    in_blocks = find_benchmark_passages(docs, benchmark, broadcast_bytes=5).collect()
    assert [(r.n_hit, r.found_items) for r in in_blocks] == [(10, ["b1"]), (4, ["b2"]), (0, []), (0, []), (0, [])]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [1, 2, 3, 4]


def test_decontamination_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(odd_docs, no_items).where("contaminated").count() == 0
    assert contamination_report(no_docs, no_items).count() == 0
    assert drop_contaminated(odd_docs, no_items).columns == odd_docs.columns


def test_items_in_capitals_count_as_words(spark):
    item = "NASA SENT A PROBE TO MARS AND I SAW IT"
    docs = spark.createDataFrame([(0, f"They say {item.lower()} today"), (1, "nothing of it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("b", item)], "item_id string, text string")
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [1]


def test_tokens_match_the_libraries(spark, odd_docs, no_docs):
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "ab", "é", "\n", "'ll", "ing", "▁", "12", "日", "<s>", "\t", "the", "."]
    texts = ODD_TEXTS + ["".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = tokenizers.Tokenizer.from_file(tokenizer(token_counts.VOCABULARY))
    expected = [len(x.ids) for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    counted = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer(token_counts.VOCABULARY)).collect()}
    assert [counted[k].n_tokens for k in range(len(texts))] == expected
    assert [counted[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]

    model = tokenizer(piece_coding.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = piece_coding.encode_pieces(docs, model)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert [ids[k] for k in range(len(texts))] == [library.encode(t or "") for t in texts]
    decoded = {r.doc_id: r.text for r in piece_coding.decode_pieces(encoded, model).collect()}
    assert [decoded[k] for k in range(len(texts))] == [library.decode(library.encode(t or "")) for t in texts]
    assert piece_coding.coding_digests(no_docs, model).count() == 0


def test_languages_of_held_out_documents(spark, sf_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(fold() != 0))
    found = identify_languages(docs.where(fold() == 0), profiles).where("lang IS NOT NULL").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = {r.doc_id: r for r in identify_languages(odd_docs, profiles).collect()}
    assert [odd[k].lang_pred for k in (0, 1, 2, 5)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd.values())
    assert learn_profiles(no_docs).empty
    assert {r.lang_pred for r in identify_languages(odd_docs, learn_profiles(no_docs)).collect()} == {"und"}


def test_documents_without_labels_stay(spark):
    texts = ["a clean text", "日本語", " 12 !", "", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_identified(docs).collect()) == [0, 1]


def test_repeated_lines(spark, odd_docs, no_docs):
    line = "the quick brown animal jumps over seventeen sleeping friends tonight"
    texts = [f"{line}\nshort one\n", f"short one\n{line.upper()}!", f"{line} again", "another sentence without anything shared whatsoever", None]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert [found[k].text for k in (0, 1, 3, 4)] == [texts[0], "short one", texts[3], None]
    assert found[1].n_dropped == 1 and found[1].n_chars == len("short one")
    odd = drop_repeated_lines(odd_docs)
    assert odd.count() == odd_docs.count() and odd.columns == [*odd_docs.columns, "n_dropped"]
    assert drop_repeated_lines(no_docs).count() == 0


def test_lines_of_repeated_rows(spark):
    repeated = "the quick brown animal jumps over seventeen sleeping friends"
    unique = "another sentence without anything shared whatsoever"
    other = "completely different words stand inside this paragraph"
    rows = [(1, repeated), (2, f"{repeated}\n{unique}"), (2, f"{repeated}\n{unique}"), (2, f"{other}\n{repeated}")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in found) == [(1, repeated, 0), (2, unique, 1), (2, unique, 1), (2, other, 1)]


def lines_left(spark, lines):
    """The numbers of the lines that stay, each line being a document of its own."""
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r.doc_id for r in drop_repeated_lines(docs).where("n_dropped = 0").collect()}


def test_lines_with_up_to_a_fifth_of_changed_words(spark):
    rng = np.random.default_rng(8)
    lines, originals = [], set()
    for k in range(300):
        n = int(rng.choice([5, 9, 17, 20, 95, 97, 193, 400]))
        words = [f"word{i}" for i in rng.zipf(1.3, n) % 50_000]
        originals.add(len(lines))
        lines.append(" ".join(words))
        for percent in (1, 5, 10, 20):
            edited = list(words)
            for place in sorted(rng.choice(n, n * percent // 100, replace=False), reverse=True):
                edited[place : place + 1] = [f"new{rng.integers(1e9)}"] if rng.integers(4) else []
            lines.append(" ".join(edited))
    left = lines_left(spark, lines)
    assert left <= originals and len(left) > 200


def test_edited_copies_of_one_line(spark):
    rng = np.random.default_rng(9)
    original = [f"word{i}" for i in range(50)]
    lines = [" ".join(original)]
    for k in range(400):
        edited = list(original)
        for place in rng.choice(50, 6, replace=False):
            edited[place] = f"new{k}x{place}"
        lines.append(" ".join(edited))
    assert lines_left(spark, lines) == {0}


def test_repeated_lines_of_few_words_or_without_spaces(spark):
    lines = ["Subscribe to our newsletter", "今天的天气非常好我们一起去公园散步吧", "ภาษาไทยไม่มีช่องว่างระหว่างคำ", "ha ha ha ha ha ha ha ha ha ha"]
    near = ["今天的天气非常好我们一起去公园跑步吧", "ha ha ha ha ha ha ha ha ha ho", "Subscribe to our magazine"]
    assert lines_left(spark, lines + lines + near) == {0, 1, 2, 3, 10}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    vectors[300:] = vectors[rng.integers(0, 20, 300)] + rng.normal(size=(300, 16)) * 0.15
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0]), (905, [])]
    found = {r.vec_id: r for r in link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9) & ~np.eye(600, dtype=bool)
    counts = np.array([found[k].n_links for k in range(600)])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.9 * linked.sum()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 906))
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert link_similar_vectors(nothing).collect()[0].component_id == 1
    assert link_similar_vectors(nothing.where("false")).count() == 0


def test_toxic_spans_and_scores(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(400):
        words = [f"word{i}" for i in rng.integers(0, 200, 30)]
        if k % 4 == 0:
            words[rng.integers(0, 30)] = rng.choice(["nastyfool", "nastyfools", "dimwit"])
        rows.append((k, " ".join(words) + ".", int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where(fold() != 0))
    found = score_toxicity(docs, model).where(fold() == 0).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in found)
    spans = [r.text[s.start : s.end] for r in found for s in r.spans]
    assert spans and set(spans) <= {"nastyfool", "nastyfools", "dimwit"}
    assert {r.score for r in score_toxicity(odd_docs, model).collect()} == {0.0}
    assert learn_toxicity(no_docs, docs.select("doc_id", "toxic")) is None
    assert score_toxicity(odd_docs, None).count() == odd_docs.count()


def test_toxic_words_of_a_small_language(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(6_000):
        small, toxic = k % 240 < 2, k % 2 == 0
        words = [f"{'palabra' if small else 'word'}{i}" for i in rng.integers(0, 50, 12)]
        if toxic:
            words[5] = "bobazo" if small else "dimwit"
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs, learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in found)


def test_arc_versions_lengths_and_revisits(spark, scratch_dir):
    page = b"HTTP/1.1 200 OK\r\nX-Capture-Number: %d\r\n\r\n<p>\r\n\r\nWARC/1.1\r\n\xff"
    version = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    first = b"filedesc://a 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(version), version)
    record = lambda n, url: b"%s 1.2.3.4 20020304050607 text/html %d\n%s\n" % (url, len(page % n), page % n)
    os.makedirs(f"{scratch_dir}/arc")
    with open(f"{scratch_dir}/arc/a.arc", "wb") as file:
        file.write(first + record(9, b"http://a/x y") + record(4, b"http://b/") + b"dns:a 1.2.3.4 2002 text/dns 3\nabc\n")
    archives.convert_arc(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc")
    rows = {r.url: r for r in archives.read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert rows["http://b/"].record_type == "response" and rows["http://b/"].payload == (page % 4).split(b"\r\n\r\n", 1)[1]
    assert rows["http://a/x y"].record_type == "revisit" and rows["http://a/x y"].refers_to_capture == 4
    assert rows["http://b/"].captured == "2002-03-04T05:06:07Z"
    assert rows["dns:a"].record_type == "resource" and rows["dns:a"].payload == b"abc"
    assert len({r.record_id for r in rows.values()}) == 3


def test_main_text(spark, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    story = "A long paragraph, with commas, which tells a story and goes on for quite a while until it ends here. " * 3
    html = [
        f"<nav><a href=x>Home</a></nav><article><h1>T&eacute;st</h1><p>{story}<p>a\n b<div class=comments><p>{story}</div></article>",
        f"<div id=menu><a>Home</a></div><div><p>{story}</p><p>{story}</p></div><footer>c</footer>",
        None, "", "<", "<p", "<script>var a = '<p>x</p>'", "</div></p></body>",
    ]
    made = spark.createDataFrame([(k, h, "mine") for k, h in enumerate(html)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(made, main_text.fit_extractor(pages)).collect()}
    assert found[0] == f"Tést\n{story.strip()}\na b" and found[1] == f"{story.strip()}\n{story.strip()}"
    assert [found[k] for k in range(2, 8)] == [""] * 6
    assert main_text.fit_extractor(made.where("html IS NULL")) is None


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<html><head><title>t</title><meta x><body><p>one<p>two", ["one", "two"]),
        ("<head><title>t</title><style>s</style><p>one", ["one"]),
        ("<head><title>t</title>one", ["one"]),
        ("<head><noscript><img src=x></noscript><title>t</title></head><p>one", ["one"]),
        ("<div><button>b<div>c</div></div><p>one", ["one"]),
        ("<div><object><p>b</div><p>one</p><div><noscript>n</noscript>two</div>", ["one", "two"]),
    ],
)
def test_unseen_elements_without_end_tag(html, blocks):
    assert [text for _, text, _ in main_text.Page(html).blocks] == blocks


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count()
        docs = kept
    assert max(Counter(r.doc_id for r in docs.collect()).values()) == 1
    assert corpus_pipeline.run(spark, small_dir).where("n_tokens > 0").count() > 0
