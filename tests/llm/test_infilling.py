"""Fill-in-the-middle texts against a plain Python version, and back to the original text."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from panelhouse.llm import infilling

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", "   ", "a", " a", "a ", "Ünïcode wörds 漢字 😀 x", "two  spaces \n and\tlines \n", "x" * 5000,
       "a mark <P> inside", "<", "< S> <", "<S <P <M", "a\x00b c", "word " * 30_000]


def _plain(key, text, seed=42, infill_pct=50):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= infill_pct:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_outputs_equal_the_plain_version_and_give_the_text_back(spark, monkeypatch):
    rng = random.Random(4)
    texts = ODD * 4 + ["".join(rng.choices("ab é\n\t<SPM>", k=rng.randint(0, 40))) for _ in range(300)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id here", "kept"), (3, "an id again", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    for pct in (50, 100):
        made = infilling.fill_in_middle(docs, infill_pct=pct)
        back = infilling.restored(F.col("infill.output"), F.col("infill.form"))
        found = made.withColumn("back", back).collect()
        assert len(found) == len(rows)
        for r in found:
            assert tuple(r.infill) == _plain(r.doc_id, r.text, infill_pct=pct), r.text
            assert (r.back, r.n) == (r.text or "", "kept")
    assert {r.infill.form for r in found} == {"plain", "spm", "psm"}


def test_slices_do_not_change_a_batch(monkeypatch):
    import numpy as np
    import pyarrow as pa

    data = pa.array([b"one two three", b"", b"four five", b"six " * 9])
    assert [(s.start, s.stop) for s in infilling._slices(data)] == [(0, 4)]
    monkeypatch.setattr(infilling, "SLICE_BYTES", 10)
    slices = infilling._slices(data)
    assert [s.start for s in slices[1:]] == [s.stop for s in slices[:-1]] and len(slices) > 1
    assert (slices[0].start, slices[-1].stop) == (0, 4)
    assert infilling._slices(data[:0]) == []
    pick = np.array([5, 5, 5, 5])
    whole = infilling.rearrange(data, pa.array(["psm"] * 4), pick, pick + 2)
    parts = [infilling.rearrange(data[s], pa.array(["psm"] * (s.stop - s.start)), pick[s], pick[s] + 2) for s in slices]
    assert [pa.concat_arrays(c).to_pylist() for c in zip(*parts)] == [c.to_pylist() for c in whole]


def test_an_empty_table_gives_an_empty_one(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
