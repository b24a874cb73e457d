"""Page texts, secrets, fingerprints and classifiers on small made-up rows."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm import credentials, merkle, quality, toxicity, wrappers


def test_page_texts(spark):
    page = ('<html><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>T {0}</h1><p>First &amp;   {0}<br>line'
            '<p><b>bold</b>ly<script>var t="</p>";</script></p><ul><li>x {0}<li>y</ul><section class="comments"><p>nice {0}</p></section></article><footer>f</footer>')
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://a.example/", ""), (10, "bad url", "plain text")]
    found = {r.id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {**{i: f"T {i} First & {i} line boldly x {i} y" for i in range(8)}, 8: "", 9: "", 10: "plain text"}


def test_page_texts_of_several_templates_on_one_host(spark):
    pages = ['<body><article><h1>T {0}</h1><p>' + 'long text {0} ' * 20 + '</p></article></body>'] * 20
    pages += ['<body><div class="menu">Home</div><div\nclass="entry\n wide"><h2>Note {0}</h2><p>short {0}</p></div></body>'] * 3 + ["plain {0}"]
    for url in ("http://a.example/x", None):
        rows = [(i, url, page.format(i)) for i, page in enumerate(pages)]
        found = {r.id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
        assert found == {**{i: f"T {i} " + " ".join([f"long text {i}"] * 20) for i in range(20)}, **{i: f"Note {i} short {i}" for i in range(20, 23)}, 23: "plain 23"}


def test_page_texts_that_never_change(spark):
    copy = "<body><nav>Home {0}</nav><div class='entry'><h1>One</h1><p>and the same text</p></div></body>"
    headed = "<body><article><h2 class='kind'>Report</h2><p>on number {0}</p></article></body>"
    entry = "<body><div class='entry'><h2>Report</h2><p>of some greater length on number {0}, told in full</p></div><div class='legal'>All rights</div></body>"
    pages = {"a": (copy, "One and the same text"), "b": (headed, "Report on number {0}"), "c": (entry, "Report of some greater length on number {0}, told in full")}
    for n in (4, 9):
        rows = [(f"{host}{i}", f"http://{host}.example/", page.format(i)) for host, (page, _) in pages.items() for i in range(n)]
        found = {r.id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
        assert found == {f"{host}{i}": text.format(i) for host, (_, text) in pages.items() for i in range(n)}


def test_page_texts_within_containers_of_the_whole_page(spark):
    article = '<article class="post-{0}"><h1>T {0}</h1><p>text {0}</p><ul><li><a href="/a">one {0}</a></li></ul></article>'
    pages = {"a": '<html><body class="home no-sidebar">%s</body></html>', "b": '<html><body><form id="page"><div class="menu">Home</div><div>%s</div></form></body></html>'}
    rows = [(f"{host}{i}", f"http://{host}.example/", (page % article).format(i)) for host, page in pages.items() for i in range(12)]
    table = spark.createDataFrame(rows, "page_id string, url string, html string")
    assert {r.id: r.text for r in wrappers.extract_text(table).collect()} == {f"{host}{i}": f"T {i} text {i} one {i}" for host in pages for i in range(12)}
    known = wrappers.host_wrappers(table.selectExpr("'a' AS host", "html")).first()
    assert len(known.wrapper) < 500


def test_secrets(make_docs):
    # Made-up credentials.
    access, secret = "AKIA" + "A1B2" * 4, "aB3" * 12
    given = [None, "", f'é token = "{"0a" * 20}" x', f"{access} and {secret}", f"only {secret}", "password: abc", "secret=" + "z" * 9 + " " + "f" * 24]
    docs = make_docs(given)
    found = {r.doc_id: r for r in credentials.report(docs).collect()}
    for i, text in enumerate(given):
        text, spans = text or "", []
        for rank, (_, _, pattern, group, least) in enumerate(credentials.STRONG):
            spans += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        joined = ",".join(f"{credentials.STRONG[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert "random:" in found[3].spans and found[4].spans == ""
    clean = {r.doc_id: r.text for r in credentials.redact(docs).collect()}
    assert clean[0] is None and clean[3] == "[secret] and [secret]" and clean[4] == given[4]


def test_secrets_are_linked_wherever_they_stand(make_docs):
    # Made-up credentials.
    secret, login = "aB3" * 20 + "x", "login=somebody"
    places = [(at, gap) for at in (0, 1, 150, 199, 200, 201) for gap in (1, 195, 200, 201)]
    texts = [" " * at + a + " " * gap + b for at, gap in places for a, b in ((secret, login), (login, secret))]
    long = ["aB3" * 300 + " " * 150 + login, login + " " * 150 + "aB3" * 300]
    found = [r.spans for r in credentials.report(make_docs(texts + long)).orderBy("doc_id").collect()]
    assert [len(s.split(",")) if s else 0 for s in found] == [2 * (gap <= 200) for _, gap in places for _ in range(2)] + [2, 2]


def test_fingerprints(make_docs, odd_texts):
    for per_block in (1000, 3):
        rows = merkle.with_next_text(make_docs(odd_texts), "doc_id", "text", docs_per_block=per_block).orderBy("id").collect()
        assert [r.next_text for r in rows] == [t or "" for t in odd_texts[1:] + odd_texts[:1]]
    found = merkle.edited_fingerprints(make_docs(odd_texts)).orderBy("doc_id").collect()
    assert found[6].fingerprint == found[7].fingerprint and found[6].near_next == 1.0
    assert 0.6 < found[8].near_edited < 0.9 and found[8].near_next < 0.1
    text = "one\ntwo\nthree"
    row = make_docs([text, text.replace("two", "2")]).select(merkle.fingerprint(F.col("text"), merkle.paragraph_leaves(F.col("text"))).alias("p")).collect()
    changed = make_docs([""]).select(merkle.changed_paragraphs(F.lit(row[0].p), F.lit(row[1].p)).alias("n")).first()
    assert changed.n == [2]


def test_grades_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(5))
    rows = []
    for i in range(900):
        grade, words = i % 3, [word() for _ in range(60)]
        words = [w + "###" for w in words] if grade == 0 else words
        if grade == 1:
            words[rng.randrange(60)] = words[rng.randrange(60)] = rng.choice(["grobian", "lump"])
        rows.append((i, " ".join(words), grade, int(grade == 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, label int")
    known, held = docs.filter("doc_id % 4 > 0"), docs.filter("doc_id % 4 = 0")
    model = quality.fit_grades(docs.select("doc_id", "text"), known.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    good = held.withColumn("p", quality.graded(F.col("text"), model)["tail"]).collect()
    assert np.mean([(r.p >= 0.5) == (r.grade > 0) for r in good]) > 0.97
    judge = toxicity.fit_toxicity(docs.select("doc_id", "text"), known.select("doc_id", "label"))
    scored = held.withColumn("s", toxicity.toxicity(F.col("text"), judge)["score"]).collect()
    assert np.mean([(r.s >= 0.7) == bool(r.label) for r in scored]) > 0.97
    assert 0 <= judge.score(None)[0] <= 1


def test_index_is_exact():
    rng = np.random.default_rng(2)
    dense = rng.random((700, 30)) * (rng.random((700, 30)) < 0.15)
    vectors = [(np.flatnonzero(v), v[v > 0]) for v in dense]
    index = toxicity.BlockMaxIndex(vectors, 30, block=16)
    for v, (at, weight) in zip(dense[:60], vectors):
        best = np.sort(dense @ v)[::-1][:15]
        assert np.allclose(index.nearest(at, weight, 15)[1], best[best > 0])
