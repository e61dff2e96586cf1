"""Encode texts into the pieces of a SentencePiece model, and decode them exactly.

An Aho-Corasick automaton over all pieces reads a text once. At each character its
output links name every piece that ends there, and each relaxes the best score of the
text so far, so the most likely segmentation is known when the text ends. A character
that no piece covers becomes its UTF-8 bytes.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import WordMemo, kept_by_worker, text_blocks

SPACE = "▁"
#: How much worse than the rarest piece a character spelled in bytes is.
BYTES_PENALTY = 10.0


class PieceModel:
    """Pieces, their log-probabilities, and the automaton that finds them.

    Models of the BPE kind store merge ranks instead of log-probabilities. Their scores
    follow Zipf's law: the piece of rank r is taken to be as likely as 1 / (r + 10).
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        normal = [i for i in range(size) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        stored = [source.get_score(i) for i in normal]
        ranked = all(score == int(score) for score in stored)
        scores = [-math.log(10 - score) for score in stored] if ranked else stored
        self.byte_ids = {int(source.id_to_piece(i)[1:-1], 16): i for i in range(size) if source.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces, so it can't spell every text")
        self.build([source.id_to_piece(i).replace(SPACE, " ") for i in normal], normal, scores)
        self.spelled = [b""] * size
        for piece, (i, _) in self.pieces.items():
            self.spelled[i] = piece.encode()
        for byte, i in self.byte_ids.items():
            self.spelled[i] = bytes([byte])

    def build(self, names: list[str], ids: list[int], scores: list[float]) -> None:
        # Whole numbers add up to the same sum in any order, so ties fall alike wherever a text is cut.
        fixed = [round(score * (1 << 20)) for score in scores]
        self.pieces = {name: (i, score) for name, i, score in zip(names, ids, fixed)}
        self.worst = min(fixed) - round(BYTES_PENALTY * (1 << 20))
        self.goto: list[dict[str, int]] = [{}]
        self.fail, self.output, self.link = [0], [None], [0]
        for name, (i, score) in self.pieces.items():
            node = 0
            for ch in name:
                if ch not in self.goto[node]:
                    self.goto[node][ch] = len(self.goto)
                    self.goto.append({})
                    self.fail.append(0)
                    self.output.append(None)
                    self.link.append(0)
                node = self.goto[node][ch]
            self.output[node] = (len(name), i, score)
        queue = deque(self.goto[0].values())
        while queue:
            node = queue.popleft()
            for ch, child in self.goto[node].items():
                back = self.fail[node]
                while back and ch not in self.goto[back]:
                    back = self.fail[back]
                self.fail[child] = self.goto[back].get(ch, 0)
                queue.append(child)
            # The nearest suffix that is itself a piece.
            back = self.fail[node]
            self.link[node] = back if self.output[back] else self.link[back]
        # Where no piece ever continues, the best path always has a border.
        inner_space = any(re.search(r"[^ ] ", name) for name in names)
        newline_alone = not any("\n" in name and len(name) > 1 for name in names)
        self.cut = (lambda text: [text]) if inner_space else re.compile("\n| *[^ \n]+| +" if newline_alone else " *[^ ]+| +").findall

    def _after_failure(self, node: int, ch: str) -> int:
        """Where the failure links lead; kept as a direct step for the next time."""
        back = node
        while back and ch not in self.goto[back]:
            back = self.fail[back]
        if ch in self.goto[back]:
            self.goto[node][ch] = self.goto[back][ch]
        return self.goto[back].get(ch, 0)

    def segment(self, text: str) -> list[int]:
        """Ids of the most likely segmentation; of equal ones, that whose last piece is longest, and so on back."""
        best, back = [0], [(0, -1)]
        goto, output, link = self.goto, self.output, self.link
        node = 0
        for end, ch in enumerate(text, 1):
            after = goto[node].get(ch)
            node = self._after_failure(node, ch) if after is None else after
            top, through = best[-1] + self.worst, (end - 1, -1)
            at = node if output[node] else link[node]
            while at:
                length, i, score = output[at]
                score += best[end - length]
                if score > top:
                    top, through = score, (end - length, i)
                at = link[at]
            best.append(top)
            back.append(through)
        ids, end = [], len(text)
        while end:
            begin, i = back[end]
            ids += [i] if i >= 0 else [self.byte_ids[b] for b in reversed(text[begin:end].encode())]
            end = begin
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text. As the model's own encoder does, a space is put before it."""
        return [i for part in self.cut(" " + text) for i in self.segment(part)] if text else []

    def decode(self, ids: list[int]) -> str:
        """The text that `encode` was given."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode()[1:]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode `text` of every row.

    Returns `doc_id`, `token_ids` (array<int>), `n_tokens` and `round_trip` (whether decoding
    the ids gives the text again). Null and empty texts have no ids. Other columns are
    ignored; repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    model_hash = zlib.crc32(model)

    def remembered() -> tuple[PieceModel, WordMemo]:
        """The model, and for each part of a text its ids and the bytes that these spell."""
        pieces = PieceModel(shared.value)

        def known(part: str) -> tuple[bytes, bytes]:
            ids = pieces.segment(part)
            return np.array(ids, np.int32).tobytes(), b"".join(map(pieces.spelled.__getitem__, ids))

        return pieces, WordMemo(known, 800_000)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, memo = kept_by_worker(("pieces", model_hash), remembered)
        for batch in text_blocks(batches):
            ids, whole = [], []
            for text in batch.column("text").to_pylist():
                parts = [memo[part] for part in pieces.cut(" " + text)] if text else []
                ids.append(b"".join([part[0] for part in parts]))
                whole.append(b"".join([part[1] for part in parts])[1:].decode() == (text or ""))
            ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int64)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), values), np.diff(ends), whole]
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], ["doc_id", "token_ids", "n_tokens", "round_trip"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean")
