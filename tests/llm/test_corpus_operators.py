"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import jaccard_join, language_id, passage_dedup, piece_viterbi, quality_model, quality_rules
from farebox.llm import queries, source_mix, token_files, top_k_search, word_piece_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, cell string"
SPACES = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def sf_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def words(seed, n, vocabulary=4000):
    r = random.Random(seed)
    return ["".join(r.choice("aeioulnrst") for _ in range(3)) + str(r.randrange(vocabulary)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: nulls, empties, copies, near copies, a shared line, a very long text."""
    base, line = words(1, 120), words(2, 12)
    texts = [None, "", " \n ", "one", "ONE", "a b c d", "é🙂 x\ty", " ".join(base), " ".join(base).upper(), " ".join(base), "- - - - - - - -"]
    for i in range(30):
        near = list(base)
        for at in random.Random(i).sample(range(120), i % 8):
            near[at] = f"new{i}"
        texts.append(" ".join(near))
        texts.append(" ".join(words(100 + i, 40) + line))
    texts += [" ".join(words(77, 30_000)), "same " * 500, " ".join(words(5, 60) + base[:70] + words(6, 60))]
    return [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(5)


def shingles(text):
    w = re.findall(SPACES, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_near_duplicates_equal_brute_force(docs, odd_rows):
    sets = {row[0]: shingles(row[1]) for row in odd_rows}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root) - 10


def test_regions_are_divided_and_joined_exactly():
    """Enough sets around a few centres that the Voronoi step is taken."""
    r, sets = random.Random(3), []
    for center in range(12):
        base = r.sample(range(center * 1000, center * 1000 + 900), 60)
        sets += [sorted({*r.sample(base, 60 - k % 14), *r.sample(range(10**6), k % 5)}) for k in range(25)]
    sets.sort(key=len)
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(set(sets[a]) & set(sets[b]))
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    values = np.concatenate([np.array(s, np.uint64) for s in sets])
    found = jaccard_join.Region(values, np.concatenate([[0], np.cumsum([len(s) for s in sets])])).link()
    assert found.tolist() == root


def test_what_is_kept_of_each_text_is_small(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.concat_ws("-", F.lit("w"), "id", i))
    texts = spark.range(20).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0]
    assert jaccard_join._profiles(texts).toArrow().nbytes < size / 8


def test_large_cells_are_dealt_out_without_losing_a_link(docs, monkeypatch):
    whole = sorted(jaccard_join.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 6)
    assert sorted(jaccard_join.near_duplicates(docs).collect()) == whole


def test_repeated_passages_are_found_and_cut(docs, odd_rows):
    passages = passage_dedup.repeated_passages(docs)
    found = {r.doc_id: (r.begin, r.end, r.partner_id) for r in passages.collect()}
    last = len(odd_rows) - 1
    assert found[last] == (60, 130, 7)
    assert 7 not in found and {8, 9} <= set(found)
    # The line of 12 words that many texts share is too short.
    assert not any(i in found for i in range(12, 71, 2))
    left = {r.doc_id: r for r in passage_dedup.remove_passages(docs, passages).collect()}
    assert left[last].text.split() == words(5, 60) + words(6, 60) and left[last].n_chars == len(left[last].text)
    assert left[7].text == odd_rows[7][1] and 8 not in left and left[0].text is None


def test_a_passage_with_small_edits_is_found(spark):
    text = words(9, 100)
    edited = text[:30] + ["other"] + text[31:60] + text[62:]
    rows = [(1, " ".join(words(10, 20) + text)), (2, " ".join(edited + words(11, 20)))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.begin, r.end) for r in found] == [(2, 0, 98)]


def test_a_long_run_of_repeated_words_is_one_passage(spark):
    """Made-up texts of one word, or of a phrase, over and over; an earlier text has a short run of the same."""
    rows = []
    for i, phrase in enumerate((["same"], words(20, 7), words(21, 20), words(22, 33))):
        run = (phrase * 3000)[:3000]
        texts = (words(30 + i, 30) + run[:40], words(40 + i, 90) + run + words(50 + i, 40), words(60 + i, 70) + run + words(70 + i, 50))
        rows += [(10 * i + k, " ".join(text)) for k, text in enumerate(texts)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 10 = 2").collect()
    assert sorted((r.doc_id, r.begin, r.end) for r in found) == [(10 * i + 2, 70, 3070) for i in range(4)]


def test_every_passage_with_seven_equal_words_between_edits_is_found(spark):
    """Made-up pairs of texts; in the second, every 8th word of the passage is another one."""
    rows = []
    for i in range(0, 80, 2):
        text = words(200 + i, 63)
        edited = [f"edit{i}x{k}" if k % 8 == 7 else word for k, word in enumerate(text)]
        rows += [(i, " ".join(words(300 + i, 40) + text)), (i + 1, " ".join(words(400 + i, 30) + edited + words(500 + i, 30)))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin, r.end) for r in found) == [(i + 1, 30, 93) for i in range(0, 80, 2)]


def test_a_passage_ends_where_other_text_begins(spark):
    """Made-up texts: after a passage, or before it, both have a common phrase amid other words."""
    text, phrase = words(40, 50), words(41, 3)
    rows = [(1, " ".join(words(42, 9) + phrase + words(43, 20) + text + words(44, 20) + phrase + words(45, 9)))]
    rows += [(2, " ".join(words(46, 60) + text + words(47, 20) + phrase + words(48, 9))), (3, " ".join(words(49, 37) + phrase + words(50, 20) + text + words(51, 60)))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin, r.end) for r in found) == [(2, 60, 110), (3, 60, 110)]


def test_both_passages_around_inserted_text_are_found(spark):
    one, two = words(52, 60), words(53, 60)
    rows = [(1, " ".join(one + two)), (2, " ".join(one + words(54, 100) + two))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.begin, r.end) for r in found) == [(0, 60), (160, 220)]


@pytest.mark.parametrize("changed", [0.05, 0.1, 0.2])
@pytest.mark.parametrize("known", [False, True])
def test_recall_of_passages_with_random_edits(spark, changed, known):
    """Made-up passages of 60 words with a share of them changed; an earlier text may have a third of the passage."""
    rows, found = [], 0
    for i in range(0, 600, 3):
        r, text = random.Random(i), words(1000 + i, 60)
        edited = list(text)
        for k in r.sample(range(60), round(changed * 60)):
            edited[k] = f"edit{i}x{k}"
        begin = r.randrange(40)
        rows += [(i, " ".join(words(2000 + i, 50) + edited[begin : begin + 20] + words(3000 + i, 50)))] if known else []
        rows += [(i + 1, " ".join(words(4000 + i, 50) + text)), (i + 2, " ".join(words(5000 + i, 50) + edited + words(6000 + i, 50)))]
    for row in passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert row.doc_id % 3 == 2
        found += min(row.end, 110) - max(row.begin, 50) >= 45
    assert found >= 180


def test_phrases_of_several_texts_make_no_passage(spark):
    """Made-up phrases of 20 words, each from another text, stand side by side."""
    phrases = [words(600 + i, 20) for i in range(3)]
    rows = [(i, " ".join(words(610 + i, 40) + phrase + words(620 + i, 40))) for i, phrase in enumerate(phrases)]
    rows.append((9, " ".join(words(630, 30) + sum(phrases, []) + words(631, 30))))
    assert passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []


def test_a_passage_of_known_lines_is_found(spark):
    """Made-up lines of 40 words; earlier texts have each of them, but only one has them in this order."""
    rows, lines = [], [words(650 + i, 40) for i in range(6)]
    for i, line in enumerate(lines):
        rows += [(10 * i, " ".join(words(660 + i, 30) + line + words(670 + i, 30)))]
    rows += [(200, " ".join(words(680, 30) + sum(lines, []) + words(681, 30))), (201, " ".join(words(682, 70) + sum(lines, []) + words(683, 30)))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.begin, r.end) for r in found] == [(201, 70, 310)]


def test_a_passage_in_most_texts_is_found_in_all(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "FREQUENT", 20)
    text = words(640, 55)
    rows = [(i, " ".join(words(700 + i, 30) + text + words(1200 + i, 20))) for i in range(300)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.begin, r.end) for r in found) == [(i, 30, 85) for i in range(1, 300)]
    assert all(r.partner_id < r.doc_id for r in found)


def test_parts_of_an_alignment_have_enough_equal_words():
    a = np.arange(300, dtype=np.uint64)
    b = a.copy()
    b[60:240] += np.uint64(1000) * (np.arange(180) % 6 < 3).astype(np.uint64)
    runs = passage_dedup.align(a, b)
    assert sum(n for _, _, n in runs) == 210
    found = passage_dedup.alike(a, b, runs, 0.75)
    assert found[0] == (0, 60, 0, 60) and found[-1][1] == 300 and found[-1][0] <= 240
    assert all(4 * (a[x:end] == b[x:end]).sum() >= 3 * (end - x) for x, end, _, _ in found)
    assert passage_dedup.common_words(np.array([1, 2, 3, 4, 5]), np.array([2, 9, 4, 3, 5])) == 3


def test_chains_keep_the_order_of_both_texts():
    x, y = np.array([0, 5, 10, 15, 20]), np.array([100, 105, 3, 115, 120])
    assert [0, 1, 3, 4] in passage_dedup.chain(x, y)


def test_token_files_round_trip(docs, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = queries.tokenizer_file("word_bpe_49k.json").decode()
    token_files.write_token_files(docs, f"file://{tmp_path}/tokens", tokenizer, end_id=1, shard_tokens=500)
    shards = token_files.read_token_files(docs.sparkSession, f"file://{tmp_path}/tokens")
    assert shards.count() > 3
    start = 0
    for row, (doc_id, text, *_) in zip(token_files.document_digests(shards).orderBy("doc_id").collect(), odd_rows):
        ids = Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers_without_decoding():
    ids = np.random.default_rng(0).integers(0, 50, 3000)
    matrix = token_files.WaveletMatrix.build(ids)
    matrix = token_files.WaveletMatrix.from_bytes(matrix.length, matrix.zeros, matrix.to_bytes())
    assert (matrix.decode() == ids).all()
    for at in (0, 511, 512, 2999):
        token = int(ids[at])
        seen = int((ids[:at] == token).sum())
        assert (matrix.access(at), matrix.rank(token, at), matrix.select(token, seen)) == (token, seen, at)
    assert matrix.rank(63, 3000) == matrix.rank(10**6, 3000) == 0


def test_pieces_are_the_best_segmentation_and_decode(docs, odd_rows):
    model = queries.tokenizer_file("piece_bpe_32k.model")
    pieces = piece_viterbi.PieceModel(model)

    def best(text):
        if not text:
            return 0
        options = [pieces.pieces[text[:n]][1] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces.pieces]
        return max(options + [pieces.worst + best(text[1:])])

    score = {i: s for i, s in pieces.pieces.values()}
    for text in (" hello", " thorough", " a  b", "xyzzy\n q"):
        assert sum(score.get(i, pieces.worst) for i in pieces.segment(text)) == best(text)
    rows = {r.doc_id: r for r in piece_viterbi.encode_documents(docs, model).collect()}
    for doc_id, text, *_ in odd_rows:
        assert rows[doc_id].round_trip and pieces.decode(rows[doc_id].token_ids) == (text or "")
        assert rows[doc_id].n_tokens == len(rows[doc_id].token_ids)


def test_word_piece_counts_equal_the_greedy_segmentation(docs, odd_rows):
    counter = word_piece_counts.PieceCounter(["a", "ab", "abc", "b"], ["c", "cd", "d", "b", "bcd"])
    assert [counter.count(w) for w in ("abcd", "abcdcd", "abb", "bx", "a")] == [2, 3, 2, 1, 1]
    rows = word_piece_counts.count_tokens(docs, queries.tokenizer_file("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_words for r in rows} == {row[0]: len(re.findall(SPACES, row[1] or "")) for row in odd_rows}
    assert all((r.n_tokens >= r.n_words) and (r.n_tokens > 0) == (r.n_words > 0) for r in rows)


def test_word_piece_counts_equal_plain_greedy_matching_with_the_vocabulary(sf_dir):
    from pyarrow import parquet
    from sentencepiece import SentencePieceProcessor

    model = queries.tokenizer_file("piece_bpe_32k.model")
    source = SentencePieceProcessor(model_proto=model)
    known = {source.id_to_piece(i) for i in range(source.get_piece_size()) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))}
    longest = max(map(len, known))

    def greedy(word):
        rest, n = "▁" + word, 0
        while rest:
            size = next((k for k in range(min(longest, len(rest)), 0, -1) if rest[:k] in known), 0)
            n += 1 if size else len(rest[0].encode())
            rest = rest[size or 1 :]
        return n

    counter = word_piece_counts.PieceCounter.from_sentencepiece(model)
    # Made-up words: a long number, Chinese without spaces, rare characters at any place.
    made_up = ["4467920212765298", "我们今天去北京看长城", "🙂", "a🙂b", "x𒀀", "𒀀𒀀the", "7", "é1ü", "<0x41>"]
    texts = parquet.read_table(f"{sf_dir}/documents.parquet", columns=["text"])["text"].to_pylist()[:300]
    found = {word for text in texts for word in re.findall(SPACES, text or "") if "▁" not in word}
    assert {word: counter.count(word) for word in found | set(made_up)} == {word: greedy(word) for word in found | set(made_up)}
    assert counter.count(made_up[0]) > 10 and counter.count(made_up[1]) > 4


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(1)
    centers = r.normal(0, 5, (5, 8))
    vectors = [(i, [float(x) for x in centers[i % 5] + r.normal(0, 0.05, 8)]) for i in range(1500)]
    vectors += [(i + 1500, vectors[i][1]) for i in range(100)]
    odd = [(2000, None), (2020, [None] * 8), (2040, [float("nan")] * 8), (2060, [float("inf")] + [0.0] * 7)]
    found = top_k_search.top_k(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), top_k_search.F.col("vec_id") % 20 == 0, k=5)
    whole = np.floor(np.array([v for _, v in vectors], np.float32).astype(np.float64) * 64).astype(np.int64)
    expected = set()
    for q in range(0, 1600, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1600), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(row) for row in found.collect()} == expected
    assert len(top_k_search.cover_tree(whole.astype(float)).children) > 1


def test_mix_reaches_its_targets(docs, odd_rows):
    rows = source_mix.mix_documents(docs).collect()
    source = {row[0]: row[3] for row in odd_rows}
    assert len(rows) == len(odd_rows) and all(0 <= r.taken <= 3 * r.size for r in rows)
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sorted(source_mix.mix_documents(docs.repartition(3)).collect()) == sorted(rows)


def test_overlapping_sources_share_documents_with_least_repetition():
    # Group 0 serves both sources; using group 1 for source 0 leaves it free for source 1.
    assert source_mix.route([10, 10], [[0, 1], [0]], [10, 10]) == [[0, 10], [10]]
    assert source_mix.share_out({"a": 100, "b": 1, None: 100}) == {"a": 165.0, "b": 3.0, None: 33.0}


def test_statistics_equal_their_definition(docs, odd_rows):
    for r in quality_rules.apply_rules(docs, []).collect():
        text = odd_rows[r.doc_id][1] or ""
        w = re.findall(SPACES, text)
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        seen = {run: runs.count(run) for run in runs} if len(runs) < 1000 else {}
        repeated = {i + k for i, run in enumerate(runs) if seen.get(run, 1) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(SPACES, line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and r.kept != r.base_failed


def test_rules_are_learned_in_order():
    rows = [{name: 0.1 for name in quality_rules.FEATURES} | {"symbols_per_word": i % 10 / 10, "label": int(i % 10 < 8)} for i in range(300)]
    (rule,) = quality_rules.learn_rules(rows)
    assert rule.tests[0].feature == "symbols_per_word" and 0.7 < rule.tests[0].threshold < 0.8
    assert quality_rules.learn_rules([]) == []


def test_models_generalise(spark, sf_dir):
    docs, labels = queries.read_table(spark, sf_dir, "documents"), queries.read_table(spark, sf_dir, "labels")
    found = queries.document_languages(spark, sf_dir).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.selectExpr("avg(cast(lang = lang_pred as int))").first()[0] > 0.98
    scored = queries.document_quality(spark, sf_dir).join(labels, "doc_id").where("held_out and quality is not null")
    assert scored.selectExpr("avg(cast(quality = predicted as int))").first()[0] > 0.95


def test_models_give_odd_texts_a_defined_result(docs, odd_rows):
    model = language_id.train([([b"the cat and the dog"], "en"), (["der Hund und die Katze".encode()], "de")] * 5)
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 10)] == ["und"] * 4 and found[6].lang_pred in ("de", "en")
    good, mixed = np.random.default_rng(0).random((2, 50, quality_model.N_FEATURES))
    rows = quality_model.score_quality(docs, quality_model.train(good, mixed, 0.8, steps=50)).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)


def test_tables_without_rows(docs):
    empty, pieces = docs.limit(0), queries.tokenizer_file("piece_bpe_32k.model")
    assert jaccard_join.near_duplicates(empty).count() == 0
    assert passage_dedup.repeated_passages(empty).count() == 0
    assert piece_viterbi.encode_documents(empty, pieces).count() == word_piece_counts.count_tokens(empty, pieces).count() == 0
    assert source_mix.mix_documents(empty).count() == quality_rules.apply_rules(empty, []).count() == 0


def test_models_of_an_empty_table(spark, docs):
    """Without labels no language is known, and no text is rejected; columns of other names don't matter."""
    empty = spark.createDataFrame([], DOCS)
    no_labels = spark.createDataFrame([], "doc_id long, quality int, label int, _id long")
    model = language_id.fit_languages(empty)
    assert {(r.lang_pred, r.score, r.accepted) for r in language_id.identify(docs, model).collect()} == {("und", 0.0, False)}
    for table in (empty, docs.withColumns({"_id": docs.doc_id, "label": docs.doc_id, "features": docs.doc_id})):
        model = quality_model.fit_quality(table, no_labels)
        assert {r.predicted for r in quality_model.score_quality(docs, model).collect()} == {1}
        assert quality_model.keep_good(table, model).count() == table.count()


def test_a_rare_language_is_learned_from_whole_texts(spark):
    """Made-up texts in two alphabets; the rare language stands only at their ends, after many digits."""
    common = [(i, "latin words in a row " * 30, "common", i) for i in range(3000)]
    rare = [(5000 + i, "0 " * 9_000 + "\u03b1\u03b2\u03b3 \u03b4\u03b5\u03b6 \u03b7\u03b8\u03b9 " * 300, "rare", i) for i in range(30)]
    labelled = spark.createDataFrame(common + rare, "doc_id long, text string, lang string, _id long")
    model = language_id.fit_languages(labelled, most_rows=200)
    assert model.languages == ["common", "rare"]
    assert model.predict("\u03b1\u03b2\u03b3 \u03b7\u03b8\u03b9".encode())[0] == "rare"
    assert model.predict(b"words in a row")[0] == "common"


def test_rules_pass_over_texts_without_words(spark):
    tests = (quality_rules.Test("symbols_per_word", True, 0.2), quality_rules.Test("symbols_per_word", True, 0.5))
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "# " * 20), (3, "# " * 20)], "doc_id long, text string")
    found = quality_rules.apply_rules(rows, [quality_rules.Rule(tests, False)]).collect()
    assert [(r.doc_id, r.n_words, r.kept) for r in sorted(found)] == [(1, 0, False), (2, 0, False), (3, 20, False), (3, 20, False)]


def test_texts_that_share_an_id_stay_whole(spark):
    text = " ".join(words(800, 70))
    rows = [(1, text, 0), (2, text + " " + " ".join(words(801, 20)), 0), (3, text, 0), (3, " ".join(words(802, 90)), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    left = passage_dedup.remove_passages(docs, passage_dedup.repeated_passages(docs)).collect()
    assert sorted((r.doc_id, len(r.text.split())) for r in left) == [(1, 70), (2, 20), (3, 70), (3, 90)]


def test_empty_and_repeated_rows_of_searches_and_files(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    token_files.write_token_files(empty, f"file://{tmp_path}/none", queries.tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    assert token_files.document_digests(token_files.read_token_files(spark, f"file://{tmp_path}/none")).count() == 0
