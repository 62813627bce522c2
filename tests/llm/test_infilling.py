"""Fill-in-the-middle examples against a plain string version.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tessera.llm import infilling

TEXTS = [None, "", "a", "…", "one two  three\n", "é" * 30 + "abc", "has <M> inside", "<<PP>> <P", "x" * 50_000 + " end.",
         "Zażółć gęślą jaźń 12\r\n", "same text", "same text"]


def expected(doc_id: int, text: str | None):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    draw = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(draw[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_examples_match_a_plain_version_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", 1) for i in range(len(TEXTS) * 20)]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string, _id int"))
    got = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"psm", "spm", "plain"}
    for r in got:
        text = TEXTS[r.doc_id % len(TEXTS)]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.back == (text or "")


def test_rows_without_id_and_empty_table(spark):
    one = infilling.fill_in_middle(spark.createDataFrame([(None, "some text")], "doc_id long, text string")).collect()
    assert one[0].doc_id is None and one[0].n == 3
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
