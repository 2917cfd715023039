"""Filter audit, URL filter and fill-in-the-middle against plain Python, on made-up rows with odd ones among them."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import fill_in_middle, filter_audit, url_filter

ODD_TEXTS = [None, "", " \t\n", "one", " one", "one ", "é é É", "日本 語 日本", "a\u00a0b a\u00a0b", "🙂 🙂🙂 x", "x" * 5_000 + " " + "x" * 5_001, "A# b$ C", "\v\f a\r\n"]
SPACES = "\x20\x09-\x0d"


def invented(draw, n):
    return " ".join(draw.choice(["stone", "River", "cloud", "éclair", "a", "windowpanes", "MORNING", "x&y"]) for _ in range(n))


def test_transducer_counts_equal_regular_expressions():
    draw = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + [invented(draw, draw.randrange(400)) for _ in range(60)]
    got = filter_audit.count_texts([t.encode() for t in texts])
    for i, text in enumerate(texts):
        words = re.findall(f"[^{SPACES}]+", text)
        expected = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))
        assert tuple(got[c][i] for c in filter_audit.COUNTS) == expected
    assert filter_audit.count_texts([b"", b""])["n_words"].tolist() == [0, 0]


def test_hash_table_tells_colliding_words_apart():
    data = np.frombuffer(b"abcdefghijabcdefghikabcdefghij", np.uint8)
    start, length = np.array([0, 10, 20, 0, 3]), np.array([10, 10, 10, 9, 0])
    first = filter_audit.distinct_spans(data, start, length, np.zeros(5, np.int64))
    assert first[[0, 2]].sum() == 1 and first[[1, 3, 4]].all()
    assert filter_audit.distinct_spans(data, start, length, np.arange(5)).all()


def audit_by_hand(docs, labels):
    """The audit's rows from (doc_id, text, lang) and (doc_id, quality, toxic), document by document."""
    good, toxic = {d for d, q, _ in labels if q == 1} - {None}, {d for d, _, t in labels if t == 1} - {None}
    ids = {}
    for doc_id, text, _ in docs:
        ids.setdefault(text or "", []).append(doc_id)
    failing = []
    for doc_id, text, lang in docs:
        words = re.findall(f"[^{SPACES}]+", text or "")
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""),
            "D": bool(re.search("[#$%&*|]", text or "")), "E": doc_id is not None and any(d is not None and d < doc_id for d in ids[text or ""]),
        }
        failing.append((lang or "", {name for name, fails in tests.items() if fails}, doc_id in good, doc_id in toxic))
    counts, removed, parts = Counter(), Counter(), {part for part, *_ in failing}
    for order in map("".join, permutations("ABCDE")):
        for part, fails, is_good, is_toxic in failing:
            gone = False
            for step, name in enumerate(order, 1):
                fell, at = name in fails, (part, order, step)
                counts[at, "kept"] += not gone and not fell
                counts[at, "removed"] += fell and not gone
                counts[at, "redundant"] += fell and gone
                counts[at, "unique_fails"] += fails == {name}
                counts[at, "good_lost"] += fell and not gone and is_good
                counts[at, "toxic_lost"] += fell and not gone and is_toxic
                removed[part, name] += fell and not gone
                gone |= fell
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return sorted((p, o, i, *(counts[(p, o, i), n] for n in names), removed[p, o[i - 1]]) for p in parts for o in map("".join, permutations("ABCDE")) for i in range(1, 6))


def test_audit_equals_filtering_each_document(spark, tmp_path):
    draw = random.Random(2)
    long = [invented(draw, 150 + 20 * i) for i in range(8)] + [" ".join(f"w{i}" for i in range(n)) for n in (199, 200, 250)]
    docs = [(i, t, "en") for i, t in enumerate(ODD_TEXTS)] + [(20 + i, draw.choice(long), draw.choice(["en", "fr", "", None])) for i in range(80)]
    docs += [(20, docs[-1][1], "fr"), (25, docs[20][1], "en"), (None, long[0], "en"), (None, None, None), docs[30]]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 90, 2)] + [(22, 1, 1), (None, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(map(tuple, filter_audit.audit_filters(spark, str(tmp_path)).collect())) == audit_by_hand(docs, labels)


def test_counts_replace_columns_of_their_name(spark):
    table = spark.createDataFrame([("two words", 99, "kept")], "text string, n_words int, `a.b` string")
    assert filter_audit.measure(table, table.columns).select("n_words", "`a.b`").collect() == [(2, "kept")]
    assert filter_audit.measure(table.limit(0), ["a.b"]).count() == 0


@pytest.mark.parametrize("block", [4, 1_024])
def test_cuts_fall_where_a_regular_expression_puts_them(monkeypatch, block):
    monkeypatch.setattr(fill_in_middle, "BLOCK", block)
    draw = random.Random(3)
    for text in [t or "" for t in ODD_TEXTS] + [invented(draw, n) for n in (7, 64, 900)]:
        units = re.findall(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+", text)
        index = fill_in_middle.CutIndex(text.encode())
        assert index.units == len(units)
        for k in {0, len(units), *(draw.randrange(len(units) + 1) for _ in range(20))}:
            head = "".join(units[:k])
            assert index.cut(k) == (len(head.encode()), len(head))


def test_rearranged_texts_are_restored(spark):
    draw = random.Random(4)
    texts = [*ODD_TEXTS, "has <S> mark", "<", "<P", *(invented(draw, n) + "<S" * (n % 2) for n in range(60))]
    rows = [(i if i else None, t, "old") for i, t in enumerate(texts)]
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"), percent=90)
    out = made.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        i, text = r.doc_id or 0, texts[r.doc_id or 0] or ""
        assert r.restored == text == (r.text or "")
        h = [int(sha256(f"42:{i or ''}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        units = re.findall(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+", text)
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
        else:
            expected = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert (r.output, r.prefix_chars, r.middle_chars, r.n) == (expected, len(prefix), len(middle), len(units))
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_url_parts_and_longest_rule(spark):
    urls = {
        "http://WWW.Example.com/en/1?x=1": ("www.example.com", "/en/1", "www.example.com/en/"), "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://badexample.com/en/#a/b": ("badexample.com", "/en/", "com/"), "x://net/es/y://com/": ("net", "/es/y://com/", "net/es/"), "http://a.net": ("a.net", "", None),
        "http://com?/": ("com", "", None), "no scheme.com/": ("", "", None), "a\nb://c.com/\nd": ("c.com", "/\nd", "com/"), "": ("", "", None),
    }
    table = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    host, path = url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
    got = {r.url: (r.host, r.path, r.fit and r.fit.rule) for r in table.select("url", host.alias("host"), path.alias("path"), url_filter.matching_rule(host, path, url_filter.RULES).alias("fit")).collect()}
    assert got == urls | {None: ("", "", None)}


def test_blocked_urls_are_learned(spark):
    draw = random.Random(5)

    def url(blocked):
        # made up for this test: blocked pages have long digit strings and many parameters, or a zone of their own
        zone = "bad" if blocked and draw.random() < 0.3 else draw.choice(["org", "net"])
        tail = f"{draw.randrange(10**12)}?a=1&b=2&c=3" if blocked else draw.choice(["about", "news/today", "contact.html"])
        return f"https://{draw.choice('abcdef')}{draw.randrange(99)}.site.{zone}/{tail}"

    rows = [(i, url(i % 5 == 0), i % 5 == 0) for i in range(1_500)]
    table = spark.createDataFrame(rows + [(None, None, None), (-1, "", None)], "id int, url string, blocked boolean")
    model = url_filter.fit(table.where("id % 3 > 0"))
    judged = {r.id: r.blocked for r in url_filter.judge(table, model).collect()}
    held_out = [(judged[i], blocked) for i, _, blocked in rows if i % 3 == 0]
    assert len(judged) == len(rows) + 2 and sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    one_kind = url_filter.fit(table.where("blocked"))
    assert one_kind.trees is None and url_filter.judge(table, one_kind).where("blocked").count() == len(rows) + 2
    assert not url_filter.judge(table, url_filter.fit(table.limit(0))).where("blocked").count()
