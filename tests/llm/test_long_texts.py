"""Work on long and malformed texts grows in proportion to their length. Texts are made up."""

import os
import random
import time

import pytest
import tiktoken

from cohortlab.llm import byte_pairs
from cohortlab.llm.html_text import main_text
from cohortlab.llm.licenses import Scanner


def seconds(work, text):
    start = time.process_time()
    work(text)
    return time.process_time() - start


def scan(text):
    scanner = Scanner()
    scanner.exact(b" " + text.encode() + b" ")
    scanner.fuzzy(text)


@pytest.mark.parametrize("work,unit", [
    (scan, "under the mit license and "), (scan, "some words all rights reserved "), (main_text, "<b>text</i> "), (main_text, "<li><b>item</li></u>"),
    (main_text, "<b><p>text</p>"),
])
def test_four_times_the_text_takes_about_four_times_as_long(work, unit):
    text = unit * (200_000 // len(unit))
    assert seconds(work, text * 4) < 10 * max(seconds(work, text), 0.05)


def test_positions_of_repeated_notices():
    text = "one two all rights reserved " * 300
    spans = Scanner().fuzzy(text.strip())
    assert [(s.first_word, s.last_word, s.edits) for s in spans] == [(5 * i + 2, 5 * i + 4, 0) for i in range(300)]
    found = Scanner().exact(b" " + b"a under the mit license " * 200)
    assert found == [(5 * i + 1, "mit") for i in range(200)]


def test_sections_of_a_long_text_keep_its_tokens(spark):
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    words = ["it's", " ", "  ", "\n", "two", "3rd", "(x)", "é", "\t", "don't", "a"]
    text = " ".join(draw.choices(words, k=4000))
    for size in (1, 7, 500):
        sections = list(byte_pairs.text_sections(text, size))
        assert "".join(sections) == text and len(sections) > 5
        assert [t for s in sections for t in encoding.encode_ordinary(s)] == encoding.encode_ordinary(text)
    coder = byte_pairs.BytePairs(ranks)
    long = "many words of one long text, " * 450_000  # 13 MB
    ids, none = coder.encode([long, None])
    assert len(none) == 0 and ids.tolist() == encoding.encode_ordinary(long)
    assert coder.decode([ids, none]) == [long.encode(), b""]
