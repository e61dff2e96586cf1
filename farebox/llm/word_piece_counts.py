"""Count the word pieces of texts without building the pieces.

A trie over the vocabulary has a failure link at every node and, beside it, the number of
pieces that following the link completes. One pass over a word adds these numbers up, in
time linear in the word's length, and gives the length of the greedy longest-match-first
segmentation (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import WordMemo, kept_by_worker, text_blocks


class PieceCounter:
    """`starts` are the pieces that can begin a word, `continuations` those that can follow.

    With `spell_out`, no word is unknown: one that begins with none of `starts` has a piece for
    the space before it, and a character without a piece has one for each of its UTF-8 bytes.
    """

    def __init__(self, starts: Iterable[str], continuations: Iterable[str], spell_out: bool = False):
        self.spell_out = spell_out
        starts, continuations = list(starts), list(continuations)
        # A character's bytes count as one piece of the trie that stands for several.
        spelled = {ch for piece in starts + continuations for ch in piece} - set(continuations) if spell_out else set()
        # Node 0 begins a word, node 1 continues one.
        self.next: list[dict[str, int]] = [{}, {}]
        accepting = [False, False]
        for root, pieces in ((0, starts), (1, [*continuations, *spelled])):
            for piece in filter(None, pieces):
                node = root
                for ch in piece:
                    if ch not in self.next[node]:
                        self.next[node][ch] = len(self.next)
                        self.next.append({})
                        accepting.append(False)
                    node = self.next[node][ch]
                accepting[node] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        if spell_out:
            self.fail[0], self.popped[0] = 1, 1
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for ch, child in self.next[node].items():
                queue.append(child)
                if accepting[child]:
                    self.fail[child], self.popped[child] = 1, len(ch.encode()) if node == 1 and ch in spelled else 1
                    continue
                back, popped = self.fail[node], self.popped[node]
                while back is not None and ch not in self.next[back]:
                    popped += self.popped[back]
                    back = self.fail[back]
                if back is not None:
                    self.fail[child], self.popped[child] = self.next[back][ch], popped

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> PieceCounter:
        """Pieces marked with a leading space begin words; the others continue them.

        The space's own piece begins the words that no marked piece does. Byte pieces spell out
        the characters that have no piece.
        """
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        pieces = [source.id_to_piece(i) for i in ids if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))]
        starts = [p[1:] for p in pieces if p[0] == "▁"]
        return cls([p for p in starts if "▁" not in p], [p for p in pieces if "▁" not in p], "▁" in pieces and any(map(source.is_byte, ids)))

    def count(self, word: str) -> int:
        """Pieces of one word; without `spell_out` 1, an unknown piece, if greedy matching gets stuck."""
        node, total = 0, 0
        for ch in word:
            while ch not in self.next[node]:
                if node == 1 and self.spell_out:
                    total += len(ch.encode())
                    break
                total += self.popped[node]
                node = self.fail[node]
                if node is None:
                    return 1
            else:
                node = self.next[node][ch]
        while node > 1:
            total += self.popped[node]
            node = self.fail[node]
            if node is None:
                return 1
        return total


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row `doc_id`, `n_words` (runs without ASCII white space) and `n_tokens` (their word pieces).

    Null and empty texts have 0 of both. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    model_hash = zlib.crc32(model)

    def remembered() -> WordMemo:
        counter = PieceCounter.from_sentencepiece(shared.value)
        return WordMemo(lambda word: counter.count(word.decode()), 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = kept_by_worker(("counts", model_hash), remembered)
        for batch in text_blocks(batches):
            split = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
            tokens = [sum(map(memo.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, split)), pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
