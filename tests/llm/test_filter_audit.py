"""The filter audit against filters applied one after the other, on small made-up texts."""

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from sensorlake.llm.filter_audit import audit_filters, bit_counts


def applied(docs: list[tuple], good: set, toxic: set) -> dict:
    texts = defaultdict(list)
    for i, text, _ in docs:
        if i is not None:
            texts[text or ""].append(i)
    failed = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failed.append((i, lang or "", {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and min(texts[text]) < i}))
    report, everywhere = {}, defaultdict(int)
    for part in {p for _, p, _ in failed}:
        rows = [(i, f) for i, p, f in failed if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                failing = sum(f[name] for _, f in rows)
                left = [(i, f) for i, f in left if not f[name]]
                only = sum(f[name] and sum(f.values()) == 1 for _, f in rows)
                everywhere[part, name] += len(gone)
                report[part, order, step] = [len(left), len(gone), failing - len(gone), only, sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {(p, order, step): [*v, everywhere[p, order[step - 1]]] for (p, order, step), v in report.items()}


def test_equals_filters_applied_in_turn(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    texts = [None, "", " \t\n", "A", "é" * 9 + "A", "x y " * 99, "nul\x00 " * 120]
    for _ in range(120):
        words = [word() for _ in range(rng.choice([5, 99, 100, 101, 160]))]
        text = " ".join(words if rng.random() < 0.5 else words[:len(words) * 3 // 4] * 2)
        texts.append((text.upper() if rng.random() < 0.3 else text) + rng.choice(["", "", " 5 %", "|"]))
    docs = [(rng.choice([i, i, i, None, 7]), rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(500)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in [*range(0, 500, 2), 7, 7, 7, None, None]]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, id string").repartition(3)
    found = audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == applied(docs, good, toxic)
    assert len(found) == 3 * 600


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_bits_are_counted():
    words = np.random.default_rng(7).integers(0, 2**32, 4321, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 100, 4321):
        assert bit_counts(words[:n]).tolist() == [sum(int(w) >> i & 1 for w in words[:n]) for i in range(32)]
