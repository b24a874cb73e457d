"""Near-duplicates, recurring passages and benchmark items against plain loops."""

import re
from collections import Counter

import numpy as np
import xxhash

from sensorlake.llm import decontaminate, phrases, simhash
from sensorlake.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    names = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= 3 and names[j] < names[i]:
                    names[i], changed = names[j], True
    return names


def test_near_duplicates(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    prints = [plain_fingerprint(t) for t in odd_texts]
    found = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].print % 2**64 for i in range(len(prints))] == prints
    names = groups(prints)
    assert [found[i].component_id for i in range(len(prints))] == names
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(names))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 6)
    values = [int(s) ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for s in seeds for a, b, c in rng.integers(0, 62, (25, 3))]
    rows = spark.createDataFrame([(v,) for v in values], "print long")
    for per_slice in (8192, 4):
        label = {r.node: r.label for r in components(simhash.fingerprint_links(rows, 3, per_slice)).collect()}
        points = sorted(set(values))
        names = groups(points)
        assert [label.get(p, p) for p in points] == [points[n] for n in names]


def test_components_over_one_or_many_slices(spark):
    rng = np.random.default_rng(8)
    chain = rng.permutation(3000)  # one chain in no order, a star, and loose pairs
    links = [*zip(chain[:-1], chain[1:]), *((5000, 5000 + i) for i in range(1, 400)), *((i + 1, i) for i in range(7000, 7100, 2)), (9000, 9000)]
    expected = {int(n): 0 for n in range(1, 3000)} | {5000 + i: 5000 for i in range(1, 400)} | {i + 1: i for i in range(7000, 7100, 2)}
    rows = spark.createDataFrame([(int(a), int(b)) for a, b in links], "a long, b long").repartition(7)
    for per_slice in (1_000_000, 700):
        assert {r.node: r.label for r in components(rows, per_slice).collect()} == expected
    assert components(rows.limit(0)).count() == 0


def test_recurring_passages(make_docs, odd_texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(odd_texts)}
    counts = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r.id: r for r in phrases.remove_recurring(make_docs(odd_texts)).collect()}
    assert len(found) == len(odd_texts)
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (found[k].n_words, found[k].n_removed, found[k].text) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert any(r.n_removed for r in found.values())


def test_benchmark_items_with_other_values(spark, make_docs):
    item = "Anna walks 12 km along the quiet river and then buys 3 red apples for 5 euros before she goes home again"
    changed = item.replace("Anna", "Boris").replace("12 km", "40 miles").replace(" 3 ", " 8 ")
    mixed = item.replace("Anna walks", "Anna and Anna walked").replace("quiet river and then buys", "loud road but never sells")
    docs = make_docs([None, "", "x", f"Before it. {item} After it.", f"so {changed} ok", mixed, "Quite another text about rivers and red apples."])
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id int, text string")
    found = {(r.id, r.item, r.changed) for r in decontaminate.find_benchmark(docs, items).collect()}
    assert found == {(3, 1, False), (4, 1, True)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [0, 1, 2, 5, 6]


def test_benchmark_item_with_one_of_two_names_changed(spark, make_docs):
    words = [f"w{chr(97 + i // 6)}{chr(97 + i % 6)}" for i in range(38)]
    words[4] = words[30] = "Anna"
    docs = make_docs([" ".join(words[:30] + ["Boris"] + words[31:]), " ".join(words[:12])])
    items = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    found = decontaminate.find_benchmark(docs, items).collect()
    assert [(r.id, r.item, round(r.share, 3), r.changed) for r in found] == [(0, 1, round(29 / 34, 3), True)]


def test_benchmark_items_of_numbers_names_few_words_or_no_spaces(spark, make_docs):
    given = ["3 14 15 92 65 35 89 79", "Anna Boris Clara David Emil Frida Gustav Hanna", "Who wrote Faust?", "今天天气很好我们去公园散步吧", "12 + 30 = 42 and 7 * 8 = 56"]
    docs = make_docs([f"Before {text} after" for text in given[:3]] + [f"昨天{given[3]}。", "13 + 31 = 44 and 6 * 9 = 54", "3 14 15 92 66 36 80 70", "Anna Boris Carl", "Who wrote it?", "今天"])
    items = spark.createDataFrame(list(enumerate(given)), "item_id int, text string")
    found = decontaminate.find_benchmark(docs, items).collect()
    assert sorted((r.id, r.item, r.share, r.changed) for r in found) == [(i, i, 1.0, i == 4) for i in range(5)]


def test_another_question_with_the_same_opening_is_no_copy(spark, make_docs):
    item = "Which of the following is in Europe: Paris London Rome Berlin Oslo Madrid Lisbon Vienna"
    docs = make_docs(["Which of the following is in Asia: Tokyo is one", f"Say: {item}"])
    found = decontaminate.find_benchmark(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert [(r.id, r.changed) for r in found.collect()] == [(1, False)]


def test_units_written_onto_their_numbers(spark, make_docs):
    item = "a train that runs 12km in 10 minutes needs how long for the next 30km of its way"
    docs = make_docs(["a train that runs 15 km in 12 minutes needs how long for the next 45km of its way", "a train that runs late needs 12km more"])
    found = decontaminate.find_benchmark(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert [(r.id, r.changed) for r in found.collect()] == [(0, True)]


def test_rows_without_or_with_repeated_ids_are_judged_by_their_text(spark, odd_texts):
    item = "where the quiet river bends twice before the old stone mill"
    texts = [odd_texts[9], odd_texts[10], odd_texts[-1], f"so {item} stands"]
    rows = [(id_, text, "x") for id_ in (None, 7) for text in texts] + [(None, texts[0], "x"), (7, texts[0], "x"), (3, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(7, texts[0]), (3, texts[1]), (7, texts[2]), (7, texts[3])])
    unnamed = docs.filter("doc_id is null")
    assert sorted(r.text for r in simhash.drop_near_duplicates(unnamed).collect()) == sorted(texts)
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert decontaminate.drop_contaminated(docs, items).count() == len(rows) - 2
