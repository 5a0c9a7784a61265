"""Token counts against the tokenizer library, repeated runs and chat repairs against plain searches."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from seasonflow.llm import repair, runs, token_counts
from tests.conftest import data_dir

ODD_TEXTS = [  # made up for the test
    None, "", " ", "\n\n word", "a  b\t\t c \n", "don't you'll they're I've 'tis 'r 'l ''s 'v", "x" * 3000, "ab" * 20000,
    "x<|endoftext|>y<|endoftext|><|endoftext|>", "naïve café 漢字 ١٢٣ ½ \u0085\u001c   \U0001f600", "12345 6'7 8's",
]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def as_docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(spark):
    rng = random.Random(5)
    letters = "  \n\t'''strvlemdabXé12٣.,! \u0085漢"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    library = Tokenizer.from_file(tokenizer_file())
    for frame in (as_docs(spark, texts), docs):
        text = {r.doc_id: r.text or "" for r in frame.select("doc_id", "text").collect()}
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame, tokenizer_file()).collect()}
        ids = [len(e.ids) for e in library.encode_batch(list(text.values()), add_special_tokens=False)]
        assert found == {i: (len(t.encode()), n) for (i, t), n in zip(text.items(), ids)}


def test_counts_of_no_rows(spark):
    assert token_counts.count_tokens(as_docs(spark, []), tokenizer_file()).collect() == []


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            at = start
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period - start), period)
            start = at + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for case in range(1500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randrange(45))]
        if case % 3 == 0 and words:
            period = rng.randint(1, len(words))
            words = [words[i % period] for i in range(len(words))]
        found = runs.find_runs(np.array(words, dtype=np.int64))
        assert list(zip(*(part.tolist() for part in found))) == plain_runs(words)


def test_collapsed_texts(spark):
    line = "once upon a time "
    texts = [None, "", " \t ", line * 5 + "the end", "a " * 11, "a " * 12, "same same " + line, "x " * 400_000, line * 5 + "the end"]
    rows = {r.doc_id: r for r in runs.collapse_runs(as_docs(spark, texts)).collect()}
    assert [rows[i].collapsed for i in range(9)] == [
        "", "", "", line + "the end", " ".join("a" * 11), "a", "same same " + line.strip(), "x", line + "the end",
    ]
    assert [tuple(r) for r in rows[3].runs] == [(0, 20, 4)] and [tuple(r) for r in rows[7].runs] == [(0, 400_000, 1)]
    report = {r.doc_id: r for r in runs.run_report(runs.collapse_runs(as_docs(spark, texts))).collect()}
    assert tuple(report[3])[1:6] == (1, 0, 20, 4, 5000) and tuple(report[0])[1:6] == (0, None, None, None, None)
    assert runs.collapse_runs(as_docs(spark, [])).collect() == []


TURN = "conv_id long, turn int, role string, text string, edit int"


def test_repair_of_odd_chats(spark):
    # chats made up for the test
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (1, "assistant", "Hel")],
        3: [(None, None, None), (5, "user", " "), (6, "tool", "42.")],
        4: [(0, "assistant", "Hello.")],
        5: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5001)],
    }
    rows = [(conv, *turn, 7) for conv, turns in chats.items() for turn in turns]
    repaired = repair.repair_chats(spark.createDataFrame(rows, TURN))
    report = {r.conv_id: r for r in repair.repair_report(repaired).collect()}
    assert {c: (r.audit, r.cost) for c, r in report.items() if c < 5} == {
        1: ("KKK", 0), 2: ("KDK", 4), 3: ("DDD", 9), 4: ("IK", 2),
    }
    assert (report[5].audit, report[5].gaps, report[5].illegal) == ("K" * 5001 + "I", 0, 0)
    assert (report[3].blank, report[3].gaps, report[2].duplicate, report[2].truncated) == (2, 0, 1, 1)
    kept = {c: [] for c in chats}
    for r in repaired.filter("edit <> 'D'").orderBy("conv_id", "position").collect():
        kept[r.conv_id].append((r.role, r.text))
    assert kept[4] == [("user", ""), ("assistant", "Hello.")] and kept[5][-1] == ("assistant", "") and kept[3] == []
    assert repair.repair_report(repair.repair_chats(spark.createDataFrame([], TURN))).collect() == []


@pytest.mark.parametrize("turns", [0, 1, 2, 7, 200])
def test_checkpointed_walk_equals_the_full_table(turns):
    rng = random.Random(turns)
    codes = bytes(rng.choice([0, 4, 4, 5, 6, 8, 8, 9, 11, 12]) for _ in range(turns))
    edits = repair.CheapestEdits()
    vectors = [repair.AT_END]
    for code in reversed(codes):
        vectors.append(edits.back(vectors[-1], code))
    letters, state = [], repair.EMPTY
    for code, after in zip(codes, vectors[-2::-1]):
        letter, state = edits.choose(after, code, state)
        letters.append(letter)
    assert [*edits.walk(codes)] == [*letters, "I" * (repair.AT_END[state] // 2)]
