"""Text operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelab.llm.class_model import CLASSES, ENDINGS, ending, exchange, fit_class_model, score_texts
from scorelab.llm.cotraining import Lesson, View, fit_quality, newton, score_quality, taught
from scorelab.llm.decontamination import Windows, find_leaks, remove_leaks
from scorelab.llm.extraction import extract_main_text, train_field
from scorelab.llm.mixing import mix_sources
from scorelab.llm.near_duplicates import near_duplicate_groups
from scorelab.llm.resharding import minimum_cost_flow, plan_resharding
from scorelab.llm.toxicity import INSULTS, Lexicon, density, fit_lexicon, fold, score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null, empty, blank, repeated, very long, and a null id."""
    long_text = " ".join(f"word{k % 977}" for k in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, long_text), (6, "A b c d e f"), (7, "a B c d e f"), (None, "no id here")]
    rows = [(i, t, "en", None if i == 4 else "s", None, "x") for i, t in rows]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_windows_match_a_plain_scan():
    dice = random.Random(3)
    for _ in range(120):
        length = dice.choice([1, 2, 3, 5])
        say = lambda n: " ".join(dice.choice("abcAé") for _ in range(dice.randrange(n)))
        items = [(i, say(9)) for i in range(3)]
        texts = [say(50) for _ in range(4)]
        sizes, spans, found = Windows.of(items, length).find([t.encode().lower() for t in texts])
        for k, text in enumerate(texts):
            words, hit, ids = text.lower().split(), set(), set()
            for i, item in items:
                own = item.lower().split()
                for a in range(max(len(own) - length, 0) + 1 if own else 0):
                    window = own[a : a + length]
                    for p in range(len(words) - len(window) + 1):
                        if words[p : p + len(window)] == window:
                            hit |= set(range(p, p + len(window)))
                            ids.add(i)
            assert sizes[k] == len(words)
            assert {x for a, b in spans.get(k, []) for x in range(a, b)} == hit
            assert found.get(k, set()) == ids


def test_leaks_are_cut_and_odd_rows_stay(spark, odd, empty):
    items = spark.createDataFrame([(1, "C d, E"), (None, "ONE"), (2, None)], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(odd, items, ["doc_id"]).collect()}
    assert found[6].item_ids == [1] and found[6].hits == [[2, 5]]
    assert found[4].item_ids == [] and found[4].hits == [[0, 1]] and found[1].n_words == 0
    cut = remove_leaks(odd, items)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == odd.columns and cut.count() == odd.count()
    assert texts[6].split() == ["A", "b", "f"] and texts[1] is None and texts[4] == ""
    assert remove_leaks(empty, items).count() == 0


def test_leaks_are_cut_alike_however_the_benchmark_is_split(spark, monkeypatch):
    passage = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(passage[a : a + 16])) for k, a in enumerate(range(0, 45, 4))]
    items.append((99, " ".join(passage[28:31])))  # a short item from the middle of longer ones
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, " ".join(["before", *passage, "after"]), "x"), (2, None, "y"), (3, "none of it", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    monkeypatch.setattr("scorelab.llm.decontamination.BLOCK_BYTES", 200)
    cut = remove_leaks(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id: (r.text and r.text.split(), r.hits) for r in cut.collect()} == {
        1: (["before", "after"], "x"), 2: (None, "y"), 3: (["none", "of", "it"], "z"),
    }


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    dice = random.Random(5)
    texts = []
    for _ in range(6):
        base = [f"w{dice.randrange(400)}" for _ in range(60)]
        for _ in range(dice.choice([2, 5, 90])):
            copy = list(base)
            for _ in range(dice.randrange(4)):
                copy[dice.randrange(60)] = f"x{dice.randrange(9999)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(56)} for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == group
    few = {r.doc_id: r for r in near_duplicate_groups(odd).collect()}
    assert few[7].component_id == 6 and few[2].component_id == 2 and few[1].n_shingles == 0
    assert near_duplicate_groups(empty).count() == 0


def test_near_duplicate_joins_never_copy_a_table_to_every_task(spark):
    docs = spark.range(50).selectExpr("id doc_id", "concat('the same six words in document ', id % 25) text")
    groups = near_duplicate_groups(docs)
    assert groups.where("doc_id <> component_id").count() == 25
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_exchange_separates_word_groups():
    table = np.zeros((ENDINGS + 9, ENDINGS + 9))
    for a, b in itertools.product(range(1, 9), repeat=2):
        table[ENDINGS + a, ENDINGS + b] = 50 if a % 2 != b % 2 else 0
    label = exchange(table, classes=3)
    assert label[ENDINGS] == 0
    assert len({*label[ENDINGS + 1 :: 2]}) == 1 and len({*label[ENDINGS + 2 :: 2]}) == 1
    assert label[ENDINGS + 1] != label[ENDINGS + 2]


def test_class_model_scores_are_probabilities_and_counts_exact(spark, odd):
    learned = spark.createDataFrame([("A b a b",), ("a b",), (None,)], "text string")
    rows = score_texts(odd, fit_class_model(learned), ["doc_id"]).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == odd.count() and all(r.score < 0 for r in rows)
    assert (got[6].n_tokens, got[6].n_known) == (7, 3) and got[1].n_tokens == 1
    # 3 a, 3 b and 3 ends: nine tokens of three kinds.
    assert got[1].base_score == pytest.approx(np.log10(3.5 / 11))


def test_class_model_score_is_the_sum_over_its_classes(spark, empty):
    dice = random.Random(9)
    # Made-up sentences: a word of the first kind, then one of the second.
    texts = [" ".join(f"{k}{dice.randrange(12)}" for k in ("a", "b") * dice.randrange(1, 9)) for _ in range(300)]
    model = fit_class_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert model.clustered > 0.8 and np.allclose((10.0**model.moves).sum(axis=1), 1)
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    home = lambda w: int(model.home.get(w.encode(), model.of_ending[ending(w.encode())]))
    members = {c: [w for w in counts if w and home(w) == c] for c in range(1, CLASSES)}
    text, before, want = "a1 b2 unseen a3", 0, 0.0
    for word in text.split():
        own = home(word)
        size = sum(counts[w] for w in members[own]) + 0.5 * (len(members[own]) + 1)
        want += model.moves[before, own] + np.log10((counts[word] + 0.5) / size)
        before = own
    want += model.moves[before, 0]
    asked = spark.createDataFrame([(1, text), (2, "a1 b2 a3 b4 a5 b6")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(asked, model, ["doc_id"]).collect()}
    assert got[1].score == pytest.approx(want) and got[2].score > got[2].base_score
    assert score_texts(empty, fit_class_model(empty), ["doc_id"]).count() == 0


def test_toxicity_folds_spares_and_normalises(spark, odd, empty):
    lexicon = Lexicon({f" {w}": 4.0 for w in INSULTS})
    automaton = lexicon.automaton()
    assert fold("An 1D10T, а m@ron!!") == " an idiot a maron "
    assert fold("ｉｄｉｏｔ ÍDÏÖT 𝐢𝐝𝐢𝐨𝐭 Übung") == " idiot idiot idiot ubung "
    assert density("you 1d10t", automaton) > density("you idiot " + "word " * 50, automaton) > 0
    assert density("the trash can", automaton) == 0 == density(None, automaton)
    scores = score_toxicity(odd, lexicon)
    assert scores.count() == odd.count() and scores.where("score >= 0.5 or score is null").count() == 0
    assert fit_lexicon(empty, empty.selectExpr("doc_id", "0 as toxic")).terms == lexicon.terms


def test_co_training_learns_from_few_labels(spark, odd, empty):
    dice = random.Random(1)
    good = lambda: " ".join(f"w{dice.randrange(300)}" for _ in range(80))
    rows = [(i, good() if i % 2 else "SPAM!! " * 60, "en", f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({c: F.lit("other") for c in ("label", "content", "quality", "quality_score")})
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    model = fit_quality(docs, labels)
    wrong = score_quality(docs, model).where((F.col("quality_score") >= 0.5) != (F.col("doc_id") % 2 == 1))
    assert wrong.count() == 0
    assert score_quality(odd, model).count() == odd.count()
    assert fit_quality(empty, labels.limit(0)) is None and score_quality(empty, model).count() == 0


def test_fits_do_not_depend_on_how_rows_are_split(spark):
    dice = np.random.default_rng(4)
    x = dice.normal(size=(300, 3))
    y = (x @ [2.0, -1.0, 0.0] + dice.normal(size=300) > 0).astype(int)
    rows = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y)], "a double, b double, c double, y int")

    def examples(batch):
        inputs = np.column_stack([batch[c].to_numpy() for c in "abc"])
        return [(inputs, batch["y"].to_numpy(), np.ones(len(inputs)))]

    for start in (np.zeros(3), np.array([-15.0, 15.0, 9.0])):
        for parts in (1, 7):
            w = newton(rows.repartition(parts), examples, [start], 1.0)[0]
            slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) + w
            assert np.abs(slope).max() < 0.05


def test_views_teach_each_other_only_what_they_are_sure_of():
    views = tuple(View(np.zeros(1), np.ones(1), np.array([1.0, 0.0])) for _ in range(2))
    inputs = (np.array([[5.0], [1.0], [-5.0], [5.0]]), np.array([[1.0], [-5.0], [1.0], [-5.0]]))
    content, metadata = taught(np.array([-1, -1, -1, 1]), inputs, [Lesson(views, (4.0, 4.0))])
    assert content.tolist() == [-1, 0, -1, 1] and metadata.tolist() == [1, -1, 0, 1]


def test_mixing_follows_the_weights_and_repeats_itself(spark, odd, empty):
    rows = [(i, "text" * 5, "a" if i % 10 else "b") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"a": 1, "b": 1})
    counts = dict(mixed.groupBy("source").count().collect())
    assert abs(counts["a"] - 3000) < 250 and abs(counts["b"] - 3000) < 250
    again = mix_sources(docs, {"a": 1, "b": 1}).select("doc_id", "copy_no")
    assert again.exceptAll(mixed.select("doc_id", "copy_no")).count() == 0
    assert set(mix_sources(odd).columns) == {*odd.columns, "source_rate", "copy_no"}
    assert mix_sources(mixed, {"a": 1, "b": 1}).columns == mixed.columns
    assert mix_sources(empty).count() == 0


def test_resharding_moves_little_and_evens_out(spark, tmp_path, odd, empty):
    assert minimum_cost_flow([10, 2], [6, 6]) == {(0, 0): 6, (0, 1): 4, (1, 1): 2}
    rows = [(i, "x" * (i % 50), 0 if i % 3 else 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int")
    plan = plan_resharding(docs, "old", 4)
    total = sum(i % 50 + 1 for i in range(3000))
    layout = plan.write(str(tmp_path / "a"))
    sizes = [r[1] for r in layout.groupBy("shard").agg(F.sum(F.length("text") + 1)).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 50 and sum(sizes) == total
    assert plan.moved_bytes <= total * 0.52
    slots = plan.slots(layout, ["doc_id"]).groupBy("shard").agg(F.min("slot"), F.max("slot"), F.countDistinct("slot"), F.count("*"))
    assert all(r[1] == 0 and r[2] + 1 == r[3] == r[4] for r in slots.collect())
    for k, table in enumerate((odd, empty)):
        plan = plan_resharding(table.withColumn("old", F.lit(None).cast("int")), "old", 4)
        assert plan.write(str(tmp_path / f"b{k}")).count() == table.count()


def test_main_text_of_an_unseen_layout(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><main><h1>Big &amp; small</h1>"
        "<p>First  line<br>goes on.<div class='ad'>Buy this now, it is good.</div><p>Second &lt;one&gt;.</main>"
        "<section class='comments'><p>I liked reading this, thank you.</p></section><footer>&copy; us</footer>"
    )
    rows = [(1, "u", page, "kept"), (2, None, None, "kept"), (3, "u", "", "kept"), (4, "u", "<p <b", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(pages, train_field()).collect()}
    assert got[1].text == "Big & small\nFirst line goes on.\nSecond <one>."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""
    assert not re.search("[<>]", got[4].text)


def test_furniture_inside_an_article_goes():
    field = train_field()
    # Made-up page parts, each with a sentence that reads like the article's own.
    other = "It is said that many readers found this part quite useful in the end."
    names = ["aside", "form", "nav", "footer", "div class=ad", "div class=comments", "div class=notice", "div id=disqus_thread"]
    names += ["div role=alert", "aside class=sidebar", "section class=comments"]
    own = ["Tram line", "The council voted on Monday to extend the tram line to the harbour.", "Work is due to begin in the spring of next year."]
    for name, inner in itertools.product(names, (f"<p>{other}</p>", other)):
        part = f"<{name}>{inner}</{name.split()[0]}>"
        page = f"<article><h1>{own[0]}</h1><p>{own[1]}</p>{part}<p>{own[2]}</p></article>"
        assert field.main_text(page).split("\n") == own, name
