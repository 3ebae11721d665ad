"""Token counts by greedy longest match, in time linear in the text and without building the pieces.

The vocabulary is a trie.  Where a word leaves the trie, the node's failure link leads to where matching goes on after
the longest pieces so far are taken off, and a stored count says how many those were.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.tables import table

#: Words whose counts a worker remembers; the memory starts anew beyond it.
REMEMBERED_WORDS = 1_000_000


class PieceCounter:
    """Counts the pieces of a word under greedy longest match.

    ``pieces`` are byte strings; those that start a word begin with ``start``.  A word that the pieces cannot make up
    counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes], start: bytes = b" "):
        self.start = start
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = node > 0
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                back, count = self.fail[parent], self.popped[parent]
                while back >= 0 and byte not in self.next[back]:
                    count += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.next[back][byte], count

    def count(self, word: bytes) -> int:
        node = total = 0
        follow, fail, popped = self.next, self.fail, self.popped
        for byte in self.start + word:
            while byte not in follow[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = follow[node][byte]
        while node > 0:
            total += popped[node]
            node = fail[node]
        return total if node == 0 else 1


def read_pieces(rank_file: str) -> list[bytes]:
    """The byte strings of a rank file: one base64 piece and its number a line."""
    with open(rank_file, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=1)
def _counter(rank_file: str) -> tuple[PieceCounter, dict[bytes, int]]:
    """One counter for each Python worker, with the words it has counted."""
    return PieceCounter(read_pieces(rank_file)), {}


def count_tokens(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` of each document; words end at ASCII white space, a null text has none."""

    @F.arrow_udf("struct<n_words: long, n_tokens: long>")
    def each(texts: pa.Array) -> pa.Array:
        counter, known = _counter(rank_file)
        words, tokens = [], []
        for text in texts:
            split = (text.as_py() or "").encode().split()
            for word in split:
                if word not in known:
                    known[word] = counter.count(word)
            words.append(len(split))
            tokens.append(sum([known[w] for w in split]))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                          ["n_words", "n_tokens"])

    counted = each.asNondeterministic()(F.col(text_col))  # so it runs once a row
    return docs.select(F.col(id_col).alias("doc_id"), counted.alias("c")).select("doc_id", "c.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece token counts of the whole ``documents`` table."""
    return count_tokens(table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
