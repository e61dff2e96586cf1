"""Learn ordered quality rules from labelled documents, and apply them as Spark expressions.

Statistics of a text are array and string functions, so they run inside the JVM. Rules are
learned by sequential covering: a conjunction of thresholds grows on one part of the
labelled documents while it gets purer, is pruned on another part, and what it covers is
set aside before the next rule is learned. The result is a decision list that reads, and
runs, as one CASE expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Labelled documents that rules are learned from, at most.
LABELLED_ROWS = 20_000
#: Statistics that rules may test: shares, so that they mean the same for texts of any length.
#: A text without words has none, and no rule that tests them covers it.
FEATURES = {
    "symbols_per_word": lambda: F.try_divide("n_symbols", "n_words"),
    "chars_per_word": lambda: F.try_divide("word_chars", "n_words"),
    "repeated_share": lambda: F.try_divide("n_repeat_words", "n_words"),
    "dup_lines_per_word": lambda: F.try_divide("n_dup_lines", "n_words"),
    "upper_share": lambda: F.try_divide("n_upper", "word_chars"),
    "marks_per_word": lambda: F.try_divide("n_marks", "n_words"),
}


class Test(NamedTuple):
    feature: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    """Texts that pass all tests get the verdict."""

    tests: tuple[Test, ...]
    keep: bool


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression that computes it once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in runs of WINDOW words that occur twice or more in the text, the first included."""
    n_runs = F.size(words) - WINDOW + 1
    hashes = F.transform(F.sequence(F.lit(0), n_runs - 1), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal runs are neighbours; sorted by place again, they can be measured.
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(runs: Column) -> Column:
            same = lambda a, b: F.coalesce(F.get(runs, a)["h"] == F.get(runs, b)["h"], F.lit(False))
            found = F.transform(runs, lambda run, j: F.when(same(j, j - 1) | same(j, j + 1), run["i"]))
            return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

        def measured(at: Column) -> Column:
            steps = F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return _with(_with(runs, places), measured)

    repeated = _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(n_runs > 1, repeated).otherwise(F.lit(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row `doc_id` and counts over its whole text; all 0 for null and empty texts.

    Words are runs without ASCII white space. `n_words`, `word_chars` (code points in words),
    `n_symbols` (any of #*$%&|<>), `n_dup_lines` (lines with a word that equal an earlier
    line), `n_repeat_words`, `n_upper` (A-Z) and `n_marks` (!?).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _with(words, counts).alias("_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_marks"),
        _with(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "_words.*", "n_symbols", "n_upper", "n_marks", "n_dup_lines")


def _covers(tests: Sequence[Test], row: dict) -> bool:
    return all(row[t.feature] is not None and (row[t.feature] > t.threshold) == t.above for t in tests)


def _purity(rows: list[dict], tests: Sequence[Test]) -> tuple[float, int]:
    """Share of low quality among the rows covered, held down where few are (Laplace), and their number."""
    covered = [row["label"] for row in rows if _covers(tests, row)]
    return (covered.count(0) + 1) / (len(covered) + 2), len(covered)


def learn_rules(rows: list[dict], least_purity: float = 0.9, least_rows: int = 5, most_tests: int = 3) -> list[Rule]:
    """Rules that reject low quality, most productive first, learned by sequential covering.

    Each row has the values of FEATURES and a `label` (1 good, 0 low). Every third row is
    kept for pruning. Learning ends when no rule reaches `least_purity` on both parts.
    """
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while any(row["label"] == 0 for row in grow):
        tests: list[Test] = []
        covered = grow
        while len(tests) < most_tests:
            base = sum(row["label"] == 0 for row in covered) / len(covered)
            best, gain = None, 0.0
            for feature in FEATURES:
                values = sorted(((row[feature], row["label"]) for row in covered if row[feature] is not None))
                low = [0]
                for _, label in values:
                    low.append(low[-1] + (label == 0))
                for i in range(1, len(values)):
                    if values[i][0] == values[i - 1][0]:
                        continue
                    for above, n, bad in ((True, len(values) - i, low[-1] - low[i]), (False, i, low[i])):
                        # Precision gained, weighed by the low quality still covered.
                        won = bad * ((bad + 1) / (n + 2) - base)
                        if n >= least_rows and won > gain:
                            best, gain = Test(feature, above, (values[i][0] + values[i - 1][0]) / 2), won
            if best is None:
                break
            tests.append(best)
            covered = [row for row in covered if _covers([best], row)]
        while len(tests) > 1 and _purity(prune, tests[:-1])[0] >= max(least_purity, _purity(prune, tests)[0]):
            tests.pop()
        if not tests or _purity(grow, tests)[0] < least_purity - 0.1 or _purity(prune, tests)[0] < least_purity - 0.1:
            break
        rules.append(Rule(tuple(tests), keep=False))
        grow = [row for row in grow if not _covers(tests, row)]
        prune = [row for row in prune if not _covers(tests, row)]
    return rules


def rules_expression(rules: Sequence[Rule]) -> Column:
    """The decision list as one CASE expression over the columns of `text_statistics`; true where nothing fires."""
    verdict = None
    for rule in rules:
        condition = F.lit(True)
        for test in rule.tests:
            value = FEATURES[test.feature]()
            condition = condition & (value > test.threshold if test.above else value <= test.threshold)
        verdict = F.when(condition, rule.keep) if verdict is None else verdict.when(condition, rule.keep)
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def fails_base_rules() -> Column:
    """Fewer than 10 words, or more than a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_rules(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules from `labels` (`doc_id`, `quality` 1 or 0) and the texts of `docs`.

    At most `most_rows` labelled documents are used, chosen by a hash of their id. Rows
    with a null label and texts that fail the base rules are left out; without labels there
    are no rules.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1))
        .select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(most_rows)
    )
    # Holds most_rows ids at most.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    known = text_statistics(texts).where(~fails_base_rules()).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = known.select("label", "doc_id", *[value().alias(name) for name, value in FEATURES.items()]).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["label"]))
    return learn_rules([row.asDict() for row in rows])


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Statistics of every row, `base_failed` and `kept`.

    Texts that pass the base rules are kept unless a learned rule rejects them.
    """
    return text_statistics(docs).withColumn("base_failed", fails_base_rules()).withColumn("kept", ~F.col("base_failed") & rules_expression(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
