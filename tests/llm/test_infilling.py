"""Fill-in-the-middle texts against a plain construction. All texts are made up."""

import hashlib

import numpy as np
import pytest

from presswork.llm.infilling import BoundaryIndex, fill_in_middle, infilled_documents, restored_text

TEXTS = [None, "", "a", "é", "🤖", "plain words", "holds <S> itself", "<<P>", "<P", "a<S", "S>b<", "M> <M", "x" * 5000,
         "é" * 3000 + "a" * 9000 + "🤖" * 4000, "ab" * 40 + "🤖" * 80, "line\r\n\x00\t end"] * 12


def expected(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_as_planned_and_restored(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    result = fill_in_middle(docs)
    got = result.select("*", restored_text(result.output, result.form).alias("restored")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        if r.doc_id is not None:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, TEXTS[r.doc_id])
            assert r.restored == (TEXTS[r.doc_id] or "")
        else:
            assert r.restored == "no id"
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_all_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in infilled_documents(spark, odd).collect():
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


@pytest.mark.parametrize("text", [
    "", "a" * 10, "é" * 5000, ("a" * 700 + "🤖" * 700) * 30, "x" * ((1 << 20) - 1) + "é" + "y" * 10, "z" * (1 << 20),
    "".join(map(chr, np.random.default_rng(2).choice([97, 233, 0x4E2D, 0x1F916], 20_000)))])
def test_index_gives_every_boundary(text):
    index, raw = BoundaryIndex(text.encode()), text.encode()
    assert len(index) == len(text)
    starts = [i for i, b in enumerate(raw) if b & 0xC0 != 0x80] + [len(raw)]
    some = range(len(text) + 1) if len(text) < 50_000 else [0, 1, len(text) // 3, len(text) - 11, len(text) - 1, len(text)]
    assert all(index.offset(i) == starts[i] for i in some)
