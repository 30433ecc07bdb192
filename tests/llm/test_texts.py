"""Text operators on small texts, odd ones included, against plain statements of the result."""

import hashlib
import os
from collections import Counter

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from cohortlab.llm import byte_pairs, fingerprints, html_text, licenses, quality, token_shards, toxicity

from made_up_text import prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
TEXTS = [
    "Plain words, and don't forget 123 numbers!", "", None, "  two  spaces \n\n and\ttabs   ", "naïve café 日本語テキスト 🙂🙂", "a" * 700, "=" * 500 + "x",
    "日本語" * 200, "the the the the the the", "\x00\x01", "word",
]


@pytest.fixture(scope="module")
def encoding(spark):
    ranks = byte_pairs.read_ranks(spark, RANKS)
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def frame(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_ids_equal_tiktoken_and_decode_exactly(spark, encoding):
    docs = frame(spark).withColumn("token_ids", F.lit("an older column"))
    coded = byte_pairs.with_token_ids(docs, RANKS)
    for r in byte_pairs.with_decoded_text(coded, RANKS).collect():
        assert r.token_ids == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_long_runs_without_a_space_equal_tiktoken(spark, encoding):
    import random

    draw = random.Random(3)
    runs = ["a" * 30_001, "ha" * 2_000, "=" * 5_000 + "-" * 700, " " * 3_000 + "x", "é" * 1_500]
    runs += ["".join(draw.choice(letters) for _ in range(1_200)) for letters in ("ab", "then", "Theination", "aeiou", "=-+")]
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(spark, RANKS))
    for text, ids in zip(runs, coder.encode(runs)):
        assert ids.tolist() == encoding.encode_ordinary(text)


def test_token_digests(spark, encoding, tmp_path):
    frame(spark).write.parquet(f"{tmp_path}/documents.parquet")
    for r in byte_pairs.document_token_digests(spark, str(tmp_path)).collect():
        text = TEXTS[r.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_shards_hold_every_sequence_once_and_resume(spark, encoding):
    layout = token_shards.Layout(length=8, per_shard=5)
    docs = frame(spark)
    shards = token_shards.training_shards(token_shards.token_sequences(docs, byte_pairs.read_ranks(spark, RANKS), layout), layout)
    rows = sorted(shards.collect(), key=lambda r: r.shard)
    assert [r.first_slot for r in rows] == [5 * i for i in range(len(rows))] and all(r.n_sequences == 5 for r in rows[:-1])
    held = {}
    for r in rows:
        for k, (doc, part) in enumerate(zip(r.doc_ids, r.parts)):
            held[doc, part] = bytes(r.tokens[16 * k : 16 * k + 16])
    for doc, text in enumerate(TEXTS):
        ids = [int.from_bytes(b[i : i + 2], "little") for (d, _), b in sorted(held.items()) if d == doc for i in range(0, 16, 2)]
        expected = encoding.encode_ordinary(text or "")
        assert ids[: len(expected)] == expected and set(ids[len(expected) :]) <= {layout.end}
    whole = b"".join(bytes(r.tokens) for r in rows)
    rest = b"".join(bytes(r.tokens) for r in token_shards.tokens_from(shards, 7, layout).collect())
    assert rest == whole[7 * layout.stride :]


def test_shards_are_written_and_read_from_their_folder(spark, tmp_path):
    layout = token_shards.Layout(length=8, per_shard=5)
    sequences = token_shards.token_sequences(frame(spark), byte_pairs.read_ranks(spark, RANKS), layout)
    given = token_shards.training_shards(sequences, layout, f"{tmp_path}/shards")
    fresh = token_shards.training_shards(sequences, layout)
    assert given.inputFiles() and all(f"{tmp_path}/shards/" in f for f in given.inputFiles())
    assert fresh.inputFiles() and not set(fresh.inputFiles()) & set(sequences.inputFiles())
    assert sorted(given.collect()) == sorted(fresh.collect()) == sorted(spark.read.parquet(f"{tmp_path}/shards").collect())
    assert token_shards.training_shards(sequences.limit(0), layout).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(size):
    import numpy as np

    first, other = (token_shards.slots(np.arange(size), size, key) for key in (1, 2))
    assert sorted(first.tolist()) == list(range(size)) == sorted(other.tolist())
    assert size < 17 or first.tolist() != other.tolist()


def test_quality_measures(spark, tmp_path):
    texts = TEXTS + ["a b c d a b c d", "x y\nx y\n\nz\nx y", "HELLO THERE ### | %% $$ words " * 20, "Good prose of many different words. " * 2]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in quality.document_quality(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        words = regex.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if regex.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(regex.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_rules_run_by_rejections_per_cost(spark):
    import time

    slow = quality.Rule("slow", lambda m: bool(time.sleep(0.001)) or True)
    quick, never = quality.Rule("quick", lambda m: True), quality.Rule("never", lambda m: False)
    docs = frame(spark)
    assert [r.name for r in quality.by_rejections_per_cost(docs, [never, slow, quick])] == ["quick", "slow", "never"]
    assert quality.keep_good(docs, [quick]).count() == 0 and quality.keep_good(docs, [never]).count() == len(TEXTS)
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_corpus_rules_keep_short_clean_texts(spark):
    # All texts are made up for the test, the junk too.
    clean = ["This.", "The shore.", "AT&T grew.", "Telecommunications. Internationalization.", "日本語の文章です。" * 40, "日本語の文章です&" + "日本語の文章です。" * 40]
    junk = [None, "", " \n", "That*** is.###", "BUY!! NOW!!", "=" * 500, "so so so so so so so"]
    assert {r.text for r in quality.keep_good(frame(spark, clean + junk)).collect()} == set(clean)


def test_license_notices(spark):
    texts = {
        "Released under the MIT License. Also: under THE mit-license!": (2, 1, 6, "mit", "mit"),
        "relased under the MIT licence": (0, None, None, "", "mit"),
        "Licensed under the GNU General Public License, version 2": (0, None, None, "", "gpl-2"),
        "CC BY-NC by nc cc by nc": (2, 0, 5, "cc-by-nc", "cc-by-nc"),
        "A story. All rights reserved.": (0, None, None, "", "all-rights-reserved"),
        "nothing to see": (0, None, None, "", ""),
        None: (0, None, None, "", ""),
    }
    rows = licenses.with_license_notices(frame(spark, list(texts)).withColumn("labels", F.lit(1))).collect()
    for r, expected in zip(sorted(rows), texts.values()):
        assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == expected
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


@pytest.mark.parametrize("text,label", [
    ("Licensed under CC BY-SA 4.0", None), ("Licensed under CC BY-ND 4.0", None), ("Licensed under the Apache License, Version 1.1", None),
    ("Released under the MPL license", None), ("Licensed under the GNU General Public License version 1", None),
    ("Licenced under CC BY-NC 4.0", "cc-by-nc"), ("Licenced under the Apache Licence, Version 2.0", "apache-2"),
    ("Relased under the MIT licence", "mit"), ("Licensed under the GNU General Public Licence, version 3", "gpl-3"),
])
def test_edits_never_turn_one_license_into_another(text, label):
    words = b" ".join(licenses.alnum_words(text)).decode()
    assert [s.label for s in licenses.Scanner().fuzzy(words)] == ([label] if label else [])


def test_fingerprints_follow_an_edit():
    text = prose(1, 900)
    edited = text[: len(text) // 2] + "an edit" + text[len(text) // 2 + 20 :]
    mark = fingerprints.fingerprint
    assert fingerprints.likeness(mark(text), mark(text)) == 1.0
    assert fingerprints.likeness(mark(text), mark(edited)) > 0.9
    assert fingerprints.likeness(mark(text), mark(prose(2, 900))) < 0.1
    assert mark(None) == mark("") and fingerprints.likeness(mark(""), mark(text)) == 0.0
    assert fingerprints.likeness(None, mark(text)) is None


def test_common_letters_equal_dynamic_programming():
    import random

    draw = random.Random(1)
    for _ in range(200):
        a, b = ("".join(draw.choice("abcd") for _ in range(draw.randint(0, 20))) for _ in "ab")
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert fingerprints._common_letters(a, b) == row[-1]


PAGES = {
    "<article><h1>T</h1><p>One &amp; two<br>three<p>Four</article><footer>f</footer>": "T\nOne & two three\nFour",
    "<div id='header'><a href='/'>Home</a></div><div class=content><h2>Title</h2><p>First, with commas, and more.</p><p>Second one.</div>"
    "<div class='comments'><p>Nice, really, I liked, it, a lot, thanks.</div>": "Title\nFirst, with commas, and more.\nSecond one.",
    "<main><p>a  \n b</p><script>var x='<p>no</p>'</script><form>no</form><!-- <p>no</p> --><ul><li>x<li>y</ul></main>": "a b\nx\ny",
    "<div><section>" + "<p>A long paragraph, with commas, and more of it.</p>" * 30 + "</section>bare text<section><p>Last</p><p>words</p></section>"
    "<ul><li>item</ul><table><tr><td>cell</table><ul><li><a>one link</a><li><a>another link</a></ul></div><div>Below, see <a>this</a>.</div>":
    "A long paragraph, with commas, and more of it.\n" * 30 + "bare text\nLast\nwords\nitem\ncell\nBelow, see this.",
    "<div class='content has-sidebar'><p>The article's text.</p><div class=sidebar><p>Aside.</p></div></div>": "The article's text.",
    "<div class='layout sidebar-left'><p>The article's text.</p><div class=sidebar><p>Aside.</p></div></div><p>Imprint.</p>": "The article's text.\nImprint.",
    "<div class='post comments-open'><p>The article's text.</p><div class=comments><p>Nice.</p></div></div><p>Imprint.</p>": "The article's text.\nImprint.",
    "<div class='elementor-widget'><h2>Title</h2></div><div class='elementor-widget'><p>One.</p></div><div class='elementor-widget'><p>Two.</p></div>"
    "<div class=footer>Foot</div>": "Title\nOne.\nTwo.",
    "<form id=page><div><p>All in one form.</p><form class=search>Find</form><select><option>x</select></div></form>": "All in one form.",
    "<form>Bare text<br>in a form</form>": "Bare text in a form",
    "<div class=post-widget><p>Short article.</p></div><div class=comments><p>A much longer comment, which says a lot.</p></div>": "Short article.",
    "<main><article><p>First.</p></article><article><p>Second, longer.</p></article><article><a href=x>More of this</a></article></main>": "First.\nSecond, longer.",
    "<p>A tag splits &<i>amp;</i> but not &amp;amp;.</p>": "A tag splits &amp; but not &amp;.",
    "<p><b>Bold<p>Next</b> and on</p></i>": "Bold\nNext and on",
    "": "", "<html></html>": "", "just text": "just text", "<p>1 < 2 and 3 > 2</p>": "1 < 2 and 3 > 2",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert html_text.main_text(html) == PAGES[html]


def test_main_text_of_a_null_page(spark):
    rows = html_text.with_main_text(spark.createDataFrame([(1, None)], "text int, html string")).collect()
    assert [tuple(r) for r in rows] == [(None, "", 0)]


def test_toxicity_on_held_out_texts(spark):
    """Texts that hold one of three made-up insults are toxic; they must be told on unseen rows."""
    insults = ["grubbler", "snotfink", "wazzocky"]
    texts = [prose(i, 60) + (f" {insults[i % 3]}{'s' * (i % 2)} " if i % 4 == 0 else " ") + prose(1000 + i, 20) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(9000, None, None), (9001, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = {r.doc_id: r for r in toxicity.with_toxicity(docs, model).collect()}
    right = sum((scored[i].toxicity_score >= 0.7) == (i % 4 == 0) for i in range(500, 800))
    assert right >= 290
    assert all(0 <= r.toxicity_score <= 1 for r in scored.values()) and not scored[9000].toxic_text
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    untaught = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.with_toxicity(docs, untaught).where("toxic_text OR toxicity_score > 0.001").isEmpty()


def test_toxicity_learns_from_every_labelled_text(spark):
    """A made-up insult that 20 of 13,000 toxic texts hold is learned, though each task sees a part."""
    n = 26_000
    texts = spark.range(n).selectExpr("id AS doc_id", "concat('w', id % 97, ' w', id % 89, IF(id % 2 = 0, concat(' w', id % 83), IF(id < 40, ' snotfink', ' grubbler'))) AS text", "'en' AS lang")
    model = toxicity.train(texts, texts.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"))
    scorer = toxicity.Scorer(model)
    assert scorer.score("w3 w5 snotfink") > 0.5 > scorer.score("w3 w5 w7")


def test_training_rows_are_shuffled_once_for_all_passes(spark):
    rows = spark.range(3000).selectExpr("id AS place", "CAST(id % 2 AS INT) AS toxic", "CAST('' AS BINARY) AS words")
    dealt = toxicity.dealt_parts(rows, 100)
    found = dealt.mapPartitionsWithIndex(lambda task, part: [(r.part, task, r.place) for r in part]).collect()
    assert sorted(place for _, _, place in found) == list(range(3000))
    tasks = {part: {t for p, t, _ in found if p == part} for part in range(100)}
    assert all(len(t) == 1 for t in tasks.values())
    assert max(Counter(t for (t,) in tasks.values()).values()) <= -(-100 // max(13, min(100, spark.sparkContext.defaultParallelism)))
    tracker, shuffled = spark.sparkContext.statusTracker(), []
    for name in ("first pass", "second pass"):
        spark.sparkContext.setJobGroup(name, name)
        dealt.count()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(j).stageIds]
        shuffled.append(sum(s.numCompletedTasks for s in stages if s))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert shuffled == [dealt.getNumPartitions()] * 2


def test_toxicity_labels_may_have_ids_of_another_type(spark):
    texts = spark.range(600).selectExpr("CAST(id AS INT) AS doc_id", "IF(id % 2 = 0, 'fine words', 'snotfink words') AS text", "'en' AS lang")
    labels = spark.range(600).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS toxic").union(spark.sql("SELECT 1L << 40, 1"))
    scorer = toxicity.Scorer(toxicity.train(texts, labels))
    assert scorer.score("snotfink words") > 0.5 > scorer.score("fine words")
