"""Personal data in whole tables against plain Python, and what the labelers decide on looser candidates."""

from __future__ import annotations

import hashlib
import re

import pytest

from seasonflow.llm import personal_data
from tests.conftest import data_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_checksum(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def counts(kind: str, hit: str) -> bool:
    digits = re.sub("[^0-9]", "", hit)
    return {
        "email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in hit.split(".")),
        "card": 12 <= len(digits) <= 19 and passes_checksum(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def strict_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if counts(kind, m[0])]
    return sorted(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_document_spans_equal_plain_python(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    rows = {r.doc_id: r for r in personal_data.document_spans(spark, data_dir(folder)).collect()}
    assert rows.keys() == {d.doc_id for d in docs}
    added = 0
    for doc in docs:
        spans, row = strict_spans(doc.text or ""), rows[doc.doc_id]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[2] == kind for s in spans) for kind in PATTERNS)
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        every = row.spans.split(",") if row.spans else []
        assert set(listed) <= set(every)
        assert [int(s.split(":")[1]) for s in every] == sorted(int(s.split(":")[1]) for s in every)
        added += len(every) - len(listed)
    assert added > 0  # numbers that run into one another


def test_labelers_accept_and_refuse(spark):
    # numbers made up for the test: cards with a right checksum, order numbers without one
    cards = ["4539578763621486", "4716461583322103", "4485275742308327"]
    assert all(map(passes_checksum, cards))
    texts = [f"order {9807915762804491 + 10 * i} was sent" for i in range(40)]
    texts = [t for t in texts if not passes_checksum(re.sub("[^0-9]", "", t))]
    texts += [f"paid with {cards[i % 3]} yesterday" for i in range(40)]
    texts += [f"paid with {cards[0]} {cards[1]} yesterday", "call +1 (578) 555-6437 4485275742308327 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[0] == texts[0] and masked[-3] == "paid with [CARD] yesterday"
    assert masked[-2] == "paid with [CARD] [CARD] yesterday" and masked[-1].endswith("[CARD] now")
