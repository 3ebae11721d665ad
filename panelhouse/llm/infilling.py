"""Fill-in-the-middle training texts: documents cut in three, with the middle moved to the end.

A model trained on such texts learns to fill gaps.  Each text is split into units (a word with the white space before
it), and a hash of the document's id picks the two cuts and the form, so that a rerun gives the same texts.  A batch
of texts is rearranged with Arrow's list and string kernels, without a Python loop over texts or units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.tables import table

#: Percentage of texts that are rearranged, and of those the percentage that starts with the suffix.
INFILL_PCT, SUFFIX_FIRST_PCT = 50, 80
SEED = 42
#: Marks before prefix, suffix and middle; a text that holds one of them stays plain.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = "<[PSM]>"
#: Bytes of text rearranged at a time; bounds a task's memory whatever Spark's batch size is.
SLICE_BYTES = 8 << 20

#: A unit ends where white space follows another character.  The byte between them never occurs in UTF-8.
_UNIT_END, _CUT = r"([^\x20\x09-\x0D])([\x20\x09-\x0D])", b"\xff"
_KIND = "struct<n: long, form: string, output: string, prefix_chars: long, middle_chars: long>"


def _slices(data: pa.Array) -> list[slice]:
    """Runs of rows of about :data:`SLICE_BYTES`."""
    part = np.cumsum(pc.binary_length(data).to_numpy(zero_copy_only=False)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(data)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _joined(units: pa.Array, keep: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The kept units of each text as one string; ``sizes`` says how many each text has."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(pa.array(keep))), b"")


def _chars(data: pa.Array) -> pa.Array:
    return pc.utf8_length(data.cast(pa.string())).cast(pa.int64())


def rearrange(data: pa.Array, wish: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Unit counts, forms, outputs and the characters of prefix and middle for a batch of texts as binary.

    ``wish`` is the form each text gets unless it must stay plain; ``first`` and ``second`` pick its cuts.
    """
    empty = pc.equal(pc.binary_length(data), 0)
    units = pc.split_pattern(pc.replace_substring_regex(data, _UNIT_END, rb"\1" + _CUT + rb"\2"), _CUT)
    n = pc.if_else(empty, 0, pc.list_value_length(units)).cast(pa.int64())
    plain = pc.or_(pc.or_(empty, pc.match_substring_regex(data, _MARKS)), pc.equal(wish, "plain"))
    form = pc.if_else(plain, "plain", wish)

    moved = pc.invert(plain)
    rows, count = units.filter(moved), n.filter(moved).to_numpy()
    at = moved.to_numpy(zero_copy_only=False)
    low, high = np.sort([first[at] % (count + 1), second[at] % (count + 1)], axis=0)
    flat, parent = pc.list_flatten(rows), pc.list_parent_indices(rows).to_numpy()
    ordinal = np.arange(len(flat)) - (np.cumsum(count) - count)[parent]
    role = (ordinal >= low[parent]).astype(np.int8) + (ordinal >= high[parent])
    prefix, middle, suffix = (_joined(flat, role == r, size)
                              for r, size in enumerate([low, high - low, count - high]))
    spm = pc.equal(form.filter(moved), "spm")
    output = pc.if_else(spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
                        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b""))
    none = pa.nulls(len(data), pa.int64())
    return [n, form, pc.replace_with_mask(data, moved, output).cast(pa.string()),
            pc.replace_with_mask(none, moved, _chars(prefix)), pc.replace_with_mask(none, moved, _chars(middle))]


def _infilled(text: Column, wish: Column, first: Column, second: Column) -> Column:
    @F.arrow_udf(_KIND)
    def each(texts: pa.Array, wishes: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        data, one, two = texts.fill_null("").cast(pa.binary()), one.to_numpy(), two.to_numpy()
        parts = [rearrange(data[s], wishes[s], one[s], two[s]) for s in _slices(data)]
        parts = parts or [rearrange(data, wishes, one, two)]
        return pa.StructArray.from_arrays([pa.concat_arrays(c) for c in zip(*parts)],
                                          ["n", "form", "output", "prefix_chars", "middle_chars"])

    return each.asNondeterministic()(text, wish, first, second)  # so it runs once a row


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from an output and its form alone."""

    @F.arrow_udf("string")
    def each(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        data, moved = outputs.cast(pa.binary()), pc.not_equal(forms, "plain")
        pieces = pc.split_pattern_regex(data.filter(moved), _MARKS)
        one, two, middle = (pc.list_element(pieces, i) for i in (1, 2, 3))
        spm = pc.equal(forms.filter(moved), "spm")
        whole = pc.if_else(spm, pc.binary_join_element_wise(two, middle, one, b""),
                           pc.binary_join_element_wise(one, middle, two, b""))
        return pc.replace_with_mask(data, moved, whole).cast(pa.string())

    return each(output, form)


def fill_in_middle(docs: DataFrame, *, into: str = "infill", infill_pct: int = INFILL_PCT,
                   suffix_first_pct: int = SUFFIX_FIRST_PCT, seed: int = SEED, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into``: the training text made of each text and how it was made.

    Its fields: ``n`` units of the text, ``form`` (``plain``, ``psm`` or ``spm``), ``output``, and the characters of
    ``prefix_chars`` and ``middle_chars`` (null if plain).  ``psm`` is prefix, suffix, middle and ``spm`` is suffix,
    prefix, middle, each part after its mark.  A null text counts as an empty one; empty texts and texts that hold a
    mark stay plain.  Rows that share an id (null ids too) draw the same numbers.  ``into`` replaces a column of
    that name.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    first, second, chance, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    wish = (F.when(chance % 100 >= infill_pct, "plain").when(order % 100 < suffix_first_pct, "spm").otherwise("psm"))
    return docs.withColumn(into, _infilled(F.col(text_col), wish, first, second))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of the whole ``documents`` table, with digests of each output and of the text
    rebuilt from it."""
    docs = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "infill.*")
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
