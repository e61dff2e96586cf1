"""Find words that are one letter apart, and point rare spellings to the common form they vary.

1. Words are runs of Latin letters, counted over all texts; rare and short ones are left out.
2. Two words one edit apart share either the first half of the shorter one or, read backwards,
   its last half. Each word goes to the groups of its halves, so no group holds all words,
   and every pair of near words meets in exactly one group.
3. In a group, the words are a minimised finite-state acceptor whose initial state is the one
   that the shared half leads to. Composed with a transducer that makes one edit, and with
   the acceptor again, it accepts exactly the pairs of near words.
4. A word's form is its most frequent near word, if that is far more frequent. Forms of forms
   lead to the word's root.

Null and empty texts have no words; repeated rows count again; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import text_blocks
from farebox.session import ensure_checkpoint_dir

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times more frequent than a word its form has to be.
FORM_RATIO = 5
#: Distinct words that a task counts before it passes their counts on.
_COUNTED_AT_ONCE = 500_000
#: Characters of a long text that are searched at once.
_PIECE = 1 << 20
#: Longer words are first compared by halves, and halves of halves.
_COMPOSED_LETTERS = 100
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def _pieces(text: str) -> Iterator[str]:
    """Cut a text so that no word is split."""
    gap, begin = re.compile("[^a-zÀ-ÿ]"), 0
    while len(text) - begin > _PIECE:
        found = gap.search(text, begin + _PIECE)
        end = found.start() if found else len(text)
        yield text[begin:end]
        begin = end
    yield text[begin:]


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """`word` and `n`, how often it stands in the texts, A-Z taken as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}").findall
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=_COUNTS)

        for batch in text_blocks(batches):
            for text in batch.column("text").to_pylist():
                # Only A-Z change when bytes are lower-cased.
                for piece in _pieces(text.encode().lower().decode()) if text else ():
                    counts.update(words(piece))
            if len(counts) > _COUNTED_AT_ONCE:
                yield rows()
                counts.clear()
        yield rows()

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptors:
    """Minimised acyclic acceptors that share their equal states."""

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self._common: dict[tuple[int, int], list[str]] = {}

    def accept(self, words: list[str], at: int = 0) -> int:
        """The initial state of an acceptor of sorted, distinct words, read from letter `at` on."""
        final = bool(words) and len(words[0]) == at
        arcs = {letter: self.accept(list(rest), at + 1) for letter, rest in groupby(words[final:], key=lambda w: w[at])}
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.final.append(final)
            self.arcs.append(arcs)
        return self.known[key]

    def common(self, x: int, y: int) -> list[str]:
        """What both states accept."""
        found = self._common.get((x, y))
        if found is None:
            found = [""] if self.final[x] and self.final[y] else []
            others = self.arcs[y]
            for letter, after in self.arcs[x].items():
                if letter in others:
                    found += [letter + rest for rest in self.common(after, others[letter])]
            self._common[x, y] = found
        return found

    def one_edit_apart(self, x: int, y: int, read: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of a word from x and one from y: one letter replaced by a later one, or one inserted.

        The edit is made where the words first differ, so each pair is found once.
        """
        for letter, after in self.arcs[y].items():
            for other, before in self.arcs[x].items():
                if other == letter:
                    yield from self.one_edit_apart(before, after, read + letter)
                elif other < letter:
                    for rest in self.common(before, after):
                        yield read + other + rest, read + letter + rest
            for rest in self.common(x, after):
                if rest[:1] != letter:
                    yield read + rest, read + letter + rest


def near_pairs(words: list[str], length: int) -> Iterator[tuple[str, str]]:
    """All pairs one edit apart, the shorter word first, if all words have `length` letters or one more.

    Pairs of two longer words are left out.
    """
    if length <= _COMPOSED_LETTERS:
        acceptors = Acceptors()
        words = sorted(words)
        yield from acceptors.one_edit_apart(acceptors.accept([w for w in words if len(w) == length]), acceptors.accept(words))
        return
    half = length // 2
    for backwards in (False, True):
        groups: dict[str, list[str]] = {}
        for word in words:
            spelled = word[::-1] if backwards else word
            groups.setdefault(spelled[:half], []).append(spelled[half:])
        for shared, rests in groups.items():
            for pair in near_pairs(rests, length - half) if len(rests) > 1 else ():
                one, other = ((shared + rest)[::-1] if backwards else shared + rest for rest in pair)
                if not backwards or one[:half] != other[:half]:
                    yield one, other


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group, its near words found there: their number and the most frequent."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out: list[tuple] = []

    def found() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * len(_NEAR)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NEAR)], schema=_NEAR)

    for (backwards, length, half), group in groupby(rows, key=lambda row: row[:3]):
        counts = {spelled[len(half) :]: n for *_, spelled, n in group}
        if len(counts) < 2:
            continue
        near: dict[str, int] = {}
        best: dict[str, tuple[int, str]] = {}
        whole = (lambda rest: (half + rest)[::-1]) if backwards else (lambda rest: half + rest)
        for pair in near_pairs(list(counts), length - len(half)):
            if backwards and pair[0][-len(half) :] == pair[1][-len(half) :]:
                continue  # They share their first half too, and meet in that group.
            for one, other in (pair, pair[::-1]):
                near[one] = near.get(one, 0) + 1
                if one not in best or counts[other] >= -best[one][0]:
                    best[one] = min(best.get(one, (1, "")), (-counts[other], whole(other)))
        out += [(whole(word), n, -best[word][0], best[word][1]) for word, n in near.items()]
        if len(out) > 10_000:
            yield found()
            out.clear()
    yield found()


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Words that have near words: `word`, `n_near`, and the most frequent near word `form` with its `form_n`."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lengths = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda n: n >= least_letters)
    twice = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    key = ["backwards", "length", "half"]
    spelled = twice.select("backwards", F.explode(lengths).alias("length"), F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("spelled"), "n").withColumn(
        "half", F.expr("substring(spelled, 1, int(length div 2))")
    )
    # A fixed number of tasks: their work is much larger than their input.
    groups = spelled.select(*key, "spelled", "n").repartition(tasks, *key).sortWithinPartitions(*key, "spelled")
    near = groups.mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, where its chain of forms ends, from `word` and `form`; chains must not be circular.

    Each step doubles the length of the chains that are followed.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        found = step.select("word", "root")
        if step.where("moved").isEmpty():
            return found


def group_spellings(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, form_ratio: float = FORM_RATIO) -> DataFrame:
    """Every word with its `n`, `n_near` near words, and the `form` (of `form_n` occurrences) and `root` that it varies.

    A word's form is its most frequent near word (of equals the first by code points) if that is
    `form_ratio` times as frequent or more, else null; `root` is then the word itself. The ratio
    must be above 1.
    """
    if form_ratio <= 1:
        raise ValueError("form_ratio must be above 1")
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, least_letters, least_count).checkpoint()
    known = words.join(near_words(words, least_letters), "word", "left")
    has_form = F.col("form_n") >= form_ratio * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(has_form, F.col(c)).alias(c) for c in ("form", "form_n")]).checkpoint()
    return known.join(roots(known.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
