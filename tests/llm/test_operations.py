"""The text operations on small rows made up for the tests, compared with brute force."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarflow.llm.compression_bands import compression_quality
from cellarflow.llm.curriculum import mix_sources, training_order, word_count
from cellarflow.llm.main_text import extract_main_text, main_text
from cellarflow.llm.near_duplicates import near_duplicate_groups
from cellarflow.llm.preference_pairs import preference_turns
from cellarflow.llm import repeated_passages
from cellarflow.llm.repeated_passages import remove_repeats
from cellarflow.llm.sequence_records import frame, read_records, unframe, write_records
from cellarflow.llm.suffix_tree_lm import score_texts
from cellarflow.llm.template_matching import benchmark_matches
from cellarflow.llm.token_attribution import attribute, passage_sections, section_tokens
from cellarflow.llm.word_tokens import tokenizer_definition

KIND = "doc_id long, text string, source string, kept string"


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghij"), random.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 300)
    return [(1, long, "a", ""), (2, long, "a", ""), (3, long + " more", "b", ""), (4, None, None, ""), (5, "", "b", ""), (6, "one", "c", ""), (None, prose(2, 50), "a", ""),
            (7, "again " * 400, "é", ""), (8, prose(3, 100) + " " + long[:500], "b", ""), (8, "x\ty", "b", ""), (8, "x\ty", "b", "")]


@pytest.fixture(scope="module", params=["rows", "empty"])
def documents(request, spark, rows):
    return spark.createDataFrame(rows if request.param == "rows" else [], KIND)


def test_quality(documents):
    found = compression_quality(documents).select("document.doc_id", "measures.*").collect()
    assert len(found) == documents.count()
    assert {r.doc_id for r in found if r.kept} <= {1, 2, 3, 8, None}
    assert all(r.n_repeat_words == 400 and r.base_failed for r in found if r.doc_id == 7)


def test_quality_of_every_chunk(spark):
    # Random letters and digits made up for the test, in place of encoded data inside prose.
    noise = "".join(np.random.default_rng(6).choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), 3400))
    text = prose(8, 900)[:4096]
    found = compression_quality(spark.createDataFrame([(1, text + noise), (2, text)], "doc_id long, text string")).select("document.doc_id", "measures.*").collect()
    assert {r.doc_id: r.bad_chunks for r in found} == {1: 0.5, 2: 0}


def test_near_duplicates(documents, scratch_dir):
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(documents, scratch_dir).collect()}
    assert found in (set(), {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (None, None)})


@pytest.mark.parametrize("surroundings", [1000, 1])
def test_repeats(documents, scratch_dir, surroundings, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_SURROUNDINGS", surroundings)
    texts = [(r.text or "").encode() for r in documents.collect()]
    starts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for t in texts:
        gone = {k for i in range(len(t) - 199) if starts[t[i : i + 200]] > 1 for k in range(i, i + 200)}
        expected[bytes(b for k, b in enumerate(t) if k not in gone)] += 1
    assert Counter(bytes(r.kept_text) for r in remove_repeats(documents, scratch_dir).collect()) == expected


def test_records(spark, documents, scratch_dir):
    write_records(documents, scratch_dir + "/r", tokenizer_definition(None), end_id=1)
    found = read_records(spark, scratch_dir + "/r").orderBy("start").collect()
    assert [r.key for r in found] == sorted((r.doc_id for r in documents.collect()), key=lambda k: (k is not None, k))
    assert all(r.start == sum(x.n_tokens for x in found[:i]) for i, r in enumerate(found))
    shuffled = read_records(spark, scratch_dir + "/r", shuffle_seed=3).collect()
    assert sorted((r.start, bytes(r.ids)) for r in shuffled) == [(r.start, bytes(r.ids)) for r in found]


def test_damaged_record():
    record = bytearray(frame(b"data"))
    assert unframe(bytes(record)) == b"data"
    record[13] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        unframe(bytes(record))


def test_mix(documents):
    mixed = mix_sources(documents, word_count(F.col("text")))
    found = mixed.select("document.source", "size", "source_size", "target", "taken").collect()
    assert len(found) == documents.count() and all(0 <= r.taken <= 2 * r["size"] for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert training_order(mixed).columns == documents.columns


def test_scores(documents, scratch_dir):
    held_out = lambda key: key is not None and zlib.crc32(str(key).encode()) % 7 == 2
    marked = documents.withColumn("learn", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, F.lit(True)))
    found = score_texts(marked, "text", F.col("learn"), scratch_dir).collect()
    words = lambda text: [*(text or "").split(), "\n"]
    counts = Counter(w for r in documents.collect() if not held_out(r.doc_id) for w in words(r.text))
    total = sum(counts.values()) + len(counts) + 1
    for r in found:
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words(r.document.text)))
        assert math.isfinite(r.score) and r.score <= 0
    assert len(found) == documents.count()


def test_scores_by_rare_sequences(spark, scratch_dir):
    """However many other texts there are, words that follow each other a few times are likelier in that order."""
    many = spark.range(400).select(F.lit(True).alias("learn"), F.expr("array_join(transform(sequence(1, 1000), i -> concat('w', pmod(xxhash64(id, i), 5000))), ' ')").alias("text"))
    few = spark.createDataFrame([(True, "a blue heron waits")] * 3 + [(False, "blue heron"), (False, "heron blue")], "learn boolean, text string")
    found = {r.document.text: r.score for r in score_texts(many.unionByName(few), "text", F.col("learn"), scratch_dir).where("not document.learn").collect()}
    assert found["blue heron"] > found["heron blue"] + 1


def tree_score(learned, text, least_divergence=0.02):
    """The score of a text by contexts of up to two words, worked out from plain counts."""
    split = lambda t: ["\n", *t.lower().split(), "\n"]
    grams = {k: Counter(tuple(w[i : i + k]) for w in map(split, learned) for i in range(k == 1, len(w) - k + 1)) for k in (1, 2, 3)}
    total = sum(grams[1].values()) + len(grams[1])
    follow = {}
    for k in (2, 3):
        for gram, n in grams[k].items():
            if n >= 2:
                follow.setdefault(gram[:-1], {})[gram[-1]] = n

    def parts(context):
        size = grams[len(context)][context] + len(follow[context])
        return {w: n / size for w, n in follow[context].items()}, 1 - sum(follow[context].values()) / size

    def kept(context):
        if context not in follow:
            return False
        (share, left), before = parts(context), {w: chance(context[1:], w) for w in follow[context]}
        after = {w: share[w] + left * before[w] for w in share}
        return sum(after[w] * math.log(after[w] / before[w]) for w in share) + left * max(1 - sum(before.values()), 1e-12) * math.log(left) >= least_divergence

    def chance(context, word):
        if not context:
            return (grams[1][word,] or len(grams[1])) / total
        if not kept(context):
            return chance(context[1:], word)
        share, left = parts(context)
        return share.get(word, 0) + left * chance(context[1:], word)

    words = split(text)
    return sum(math.log10(chance(tuple(words[max(i - 2, 0) : i]), words[i])) for i in range(1, len(words)))


@pytest.mark.parametrize("common_share", [2e-6, 0.05, 2])
@pytest.mark.parametrize("branch_words", [1 << 19, 30])
def test_scores_equal_plain_counts(spark, scratch_dir, common_share, branch_words):
    random = np.random.default_rng(4)
    texts = [" ".join(random.choice(list("abcde"), 12, p=[0.4, 0.3, 0.1, 0.1, 0.1])) + " x y z" * (i % 3) for i in range(30)] + ["", "a", "new a b", "x y z"]
    rows = spark.createDataFrame([(i, t, i % 5 > 0) for i, t in enumerate(texts)], "id long, text string, learn boolean")
    learned = [t for i, t in enumerate(texts) if i % 5]
    for r in score_texts(rows, "text", F.col("learn"), scratch_dir, common_share=common_share, branch_words=branch_words).collect():
        assert r.score == pytest.approx(tree_score(learned, r.document.text))


def test_benchmark(spark, documents):
    question = "If Anna buys 12 apples for 3 kg of flour and then gives Anna 12 more, how many are left today"
    other = question.replace("12", "40").replace("Anna", "Berta")
    broken = question.replace("12 apples", "40 apples").replace("buys", "buys")
    asked = spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")
    more = documents.unionByName(spark.createDataFrame([(20, f"so {prose(5, 9)} {question}", "a", ""), (21, other, "a", ""), (22, broken, "a", "")], KIND))
    assert {(r.doc_id, r.item, r.same_values) for r in benchmark_matches(more, asked).collect()} == {(20, 1, True), (21, 1, False)}


def test_benchmark_values_become_equal(spark):
    question = "A box holds 3 red and 5 blue balls and another holds 3 more so how many are there"
    asked = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [(1, question.replace("3", "4").replace("5", "4")), (2, question.replace("3 more", "4 more"))]
    assert [(r.doc_id, r.same_values) for r in benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), asked).collect()] == [(1, False)]


def test_benchmark_short_questions(spark):
    """Copies are found at every place in a document, whatever the question's length."""
    questions = {n: " ".join(prose(50 + n, n).split()) for n in (2, 5, 8, 9, 10)}
    asked = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    texts = [(10 * n + before, f"{prose(70, before)} {question} {prose(71, 9)}") for n, question in questions.items() for before in range(4)]
    found = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), asked).collect()
    assert {(r.doc_id, r.item) for r in found if r.share == 1} == {(key, key // 10) for key, _ in texts}


def test_tokens_by_line(documents):
    found = section_tokens(documents, tokenizer_definition(None)).collect()
    assert len(found) == sum((r.text or "").count("\n") + 1 for r in documents.collect())
    spans = [np.array(x) for x in ([0, 4, 8], [4, 9, 12], [0, 6], [6, 11])]
    assert [x.tolist() for x in attribute(*spans)] == [[0, 1, 1], [False, True, True]]


def test_preferences(spark):
    # Conversations made up for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "a"), (None, 0, "user", "b")]
    chosen = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rejected = chosen.withColumn("text", F.regexp_replace("text", "yes", "no"))
    found = {(r.conv_id, r.part, r.turn, r.learned) for r in preference_turns(chosen, rejected).collect()}
    assert found == {(1, "prompt", 0, False), (1, "chosen", 1, True), (1, "rejected", 1, True), (2, "prompt", 0, False)}


def test_preferences_keep_tied_turns(spark):
    # Conversations made up for the test.
    turns = [(1, None, "user", "hi"), (1, None, "user", "there"), (1, None, "user", "there"), (1, 1, "assistant", "also"), (1, 1, "assistant", "yes")]
    chosen = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rejected = chosen.withColumn("text", F.regexp_replace("text", "yes", "no"))
    found = preference_turns(chosen, rejected).orderBy("part", "turn", "tie").collect()
    texts = {part: [r.rendered.split("\n")[1] for r in found if r.part == part] for part in ("prompt", "chosen", "rejected")}
    assert texts == {"prompt": ["hi", "there", "also"], "chosen": ["yes"], "rejected": ["no"]}


def test_main_text():
    page = """<body><div id="menu"><a href=1>x</a></div><div class="content"><h2>Title</h2><p>First &amp; long paragraph of text here.<p>Second <b>one</b>
      here</div><div class="sidebar"><p>side text</p></div><section id="comments"><p>I love it</p></section><footer>foot</footer></body>"""
    assert main_text(page) == "Title\n\nFirst & long paragraph of text here.\n\nSecond one here"
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_main_text_without_article():
    page = """<body><div><a href=1>Home</a> <a href=2>News</a></div><div class="content">Bare text with <a href=3>a link</a> first.
      <div><p>A long and dense paragraph of text that has no tags at all in it.</p><p>Another long and dense paragraph of text without tags.</p></div>
      <ul><li>one</li><li>two</li></ul><table><tr><td>1</td><td>2</td></tr></table>Bare text last.<ul><li><a href=4>More</a></li></ul></div></body>"""
    assert main_text(page).split("\n\n") == [
        "Bare text with a link first.", "A long and dense paragraph of text that has no tags at all in it.",
        "Another long and dense paragraph of text without tags.", "one", "two", "1", "2", "Bare text last."]


def test_main_text_does_not_hang_on_names():
    paragraphs = "<p>Some long text that is what the page is about.</p><p class='social-history'>More of the same text stands here.</p>"
    expected = "Some long text that is what the page is about.\n\nMore of the same text stands here."
    comments = f"<div class='comments'>{'<p>A comment that a reader left here.</p>' * 9}</div>"
    for start, end in (("<article>", "</article>"), ("<div>", "</div>"), ("<form>", "</form>"), ("<div class='content comments-open'>", "</div>"), ("<main>", f"</main>{comments}")):
        assert main_text(f"<body><nav><a href=1>Home</a></nav>{start}{paragraphs}{end}<div class='ad'>Buy this now.</div><footer>Imprint</footer></body>") == expected


@pytest.mark.parametrize("pages", [[], [(1, None, "a", "b"), (1, "", None, None), (2, "<p>one two</p>" * 2000, "", ""), (2, "<p>x", "", "")]])
def test_main_text_of_tables(spark, pages):
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, html string, text string, page string")).select("page.*", "text").collect()
    assert sorted((r[0], r[-1]) for r in found) == sorted((p, main_text(h)) for p, h, *_ in pages)


def test_tokens_that_cross_passages(spark):
    # Made-up words that are split into tokens of several letters, and passages that end inside them.
    text = "internationalisation " * 120 + "\nshort\n\n" + "é" * 2500
    tokenizer = tokenizer_definition(None)
    found = section_tokens(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), tokenizer, sections=passage_sections).collect()
    spans = [o for o in Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).offsets if o[0] < o[1]]
    expected = []
    for line_start, line in zip(np.cumsum([0] + [len(x) + 1 for x in text.split("\n")]), text.split("\n")):
        expected += [[line_start + a, line_start + min(a + 1000, len(line)), 0, 0] for a in range(0, max(len(line), 1), 1000)]
    for begin, end in spans:
        overlaps = [min(end, s[1]) - max(begin, s[0]) for s in expected]
        if max(overlaps) > 0:
            best = overlaps.index(max(overlaps))
            expected[best][2] += 1
            expected[best][3] += max(overlaps) < end - begin
    rows = sorted(found, key=lambda r: (r.key, r.section))
    assert [[r.first_char, r.end_char, r.n_tokens, r.n_crossing] for r in rows if r.key == 1] == expected
    assert sum(r.n_crossing for r in rows) > 0 and [tuple(r)[1:] for r in rows if r.key == 2] == [(0, 0, 0, 0, 0)]
