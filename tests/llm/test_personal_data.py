"""Personal data: fixed rules against a plain scan, secrets against labels."""

import os
import random
import re

from lakeworks.llm.personal_data import (KINDS, estimate_reliability, find_personal_data, mask_personal_data,
                                         run_personal_data)

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        back = digits[::-1]
        return 14 <= len(digits) <= 19 and (
            sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def brute(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(RULES)
                  for m in re.finditer(RULES[kind], text or "") if passes(kind, m.group()))


def certain(spans):
    return [tuple(s) for s in spans if s.kind < 4]


def test_fixed_rules_match_a_plain_scan(spark):
    rng = random.Random(3)
    # Made-up numbers and addresses.
    bits = ["4111 1111 1111 1111", "4111-1111-1111-1112", "5", " ", "-", "--", "1.2.3.4", "300.1.1.1", ".", "a@b.c",
            "x_@d-e.f.g", "@", "+1 (555) 010-9999", "+", "é", "🙂", "0012", "\n", "a@1.2.3.4", "(", ")", "%"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(0, 14)))) for i in range(1000)]
    rows += [(-1, None), (-2, ""), (-3, "1" * 20_000), (-4, "1.2" * 3_000), (-5, "a." * 10_000 + "@" + "b." * 10_000 + "c"),
             (-6, "1 " * 10_000), (-7, "+1" + "(" * 50_000)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in got:
        assert certain(r.spans) == brute(r.text), r.text[:200]


def test_secrets_are_told_from_plain_numbers(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):
        # Made-up keys beside harmless long numbers and codes.
        key = "".join(rng.choices("0123456789abcdef", k=40))
        number = "".join(rng.choices("0123456789", k=20))
        rows.append((i, f'né x token = "{key}" order {number} end', key))
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    for r in found.collect():
        secret = [r.text[s.start:s.end] for s in r.spans if KINDS[s.kind] == "secret"]
        assert len(secret) == 1 and secret[0] in r.text.split('"')
    masked = mask_personal_data(found).collect()
    assert all('token = "[SECRET]"' in r.text and r.text.endswith("end") for r in masked)


def test_short_passwords_and_parted_keys(spark):
    rng = random.Random(6)
    rows = []
    for i in range(100):
        # Made-up passwords and keys beside harmless codes.
        key, word = "".join(rng.choices("0123456789abcdef", k=32)), f"hunter{rng.randint(0, 99)}"
        parted = "-".join((key[:8], key[8:12], key[12:16], key[16:20], key[20:] ))
        parted += "".join(rng.choices("0123456789abcdef", k=36 - len(parted)))
        number = "".join(rng.choices("0123456789", k=20))
        rows += [(3 * i, f"login with password = {word}, then order {number} end"), (3 * i + 1, f'token: "{parted}" order {number} end'),
                 (3 * i + 2, f"the key to room {i} and order {number} end")]
    masked = {r.doc_id: r.text for r in mask_personal_data(
        find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    for i, text in rows:
        number = text.split()[-2]
        assert masked[i] == (f"login with password = [SECRET], then order {number} end", f'token: "[SECRET]" order {number} end',
                             text)[i % 3]


def test_reliability_separates_good_from_random_labelers():
    rng, patterns = random.Random(5), {}
    for _ in range(20_000):
        truth = rng.random() < 0.3
        votes = tuple(int((rng.random() < good) == truth) for good in (0.95, 0.9, 0.85)) + (rng.randint(0, 1),)
        patterns[votes] = patterns.get(votes, 0) + 1
    chance, rates = estimate_reliability(patterns)
    assert abs(rates["shape"][0] - 0.95) < 0.03 and abs(rates["mixed"][0] - 0.5) < 0.05
    assert chance[1, 1, 1, 0] > 0.95 > 0.05 > chance[0, 0, 0, 1]


def test_whole_table_and_empty_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    want = {r.doc_id: brute(r.text) for r in docs.collect()}
    names = list(RULES)
    for r in run_personal_data(spark, sf001).collect():
        own = [s for s in r.spans.split(",") if s and not s.startswith("secret")]
        assert own == [f"{names[k]}:{a}:{b}" for a, k, b in want[r.doc_id]]
        assert r.n_email == sum(k == 0 for _, k, _ in want[r.doc_id])
    assert find_personal_data(docs.limit(0)).collect() == []
