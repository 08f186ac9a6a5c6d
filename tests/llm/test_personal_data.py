"""Personal data by format against plain Python, and secrets by the words before them. All data are made up."""

from __future__ import annotations

import random
import re
import time

from mobiscope.llm.personal_data import find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((kind, *m.span()))
    return found


def test_formats_match_plain_python(spark):
    rng = random.Random(12)
    parts = ["a.b@c.de", "x@y", "10.0.0.1", "1.2.3.400", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (170) 123-4567", "+1 2"]
    parts += ["é", "word", "12", "-", "+", "@", ".", "\n", "5500005555555559"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [" ".join(rng.choice(parts) for _ in range(3000)), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in find_personal_data(docs).collect():
        assert [tuple(s) for s in r["spans"] if s["kind"] != "id"] == plain_spans(texts[r["doc_id"]])


def test_secrets_after_signs_are_found_and_other_runs_stay(spark):
    rng = random.Random(13)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    texts = [f'{rng.choice(["Thus", "blue", "the"])}{i} token = "{k}" ends' for i, k in enumerate(keys[:20])]
    texts += [f"commit number{i} was {k} today" for i, k in enumerate(keys[20:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(20)] == [t.replace(k, "[id]") for t, k in zip(texts, keys[:20])]


def test_a_log_with_many_addresses_takes_seconds(spark):
    text = "".join(f"10.0.{i // 250 % 250}.{i % 250} request{i:07d} " for i in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.time()
    masked = mask_personal_data(docs).first()["text"]
    assert masked.count("[ip]") == 50_000 and time.time() - start < 60


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, base string, others string")
    assert find_personal_data(empty).count() == 0 and mask_personal_data(empty).columns == empty.columns
