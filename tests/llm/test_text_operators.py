"""Text operators against plain Python on small rows made up here: nulls, blanks, copies, repeated ids, long texts."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, n long, label string, score double, key long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéßо", k=rng.randint(1, 7))) for _ in range(400)]
    long = [" ".join(rng.choices(vocabulary, k=n)) for n in (60, 90, 120, 7, 3, 6000)]
    words = long[2].split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in (0, 50, 119)]
    far = " ".join("other" if i % 9 == 0 else w for i, w in enumerate(words))
    odd = [None, "", " \n\t", "x", "a  b\n\n漢字 😀  　  ▁ end ", "UPPER Case\r\nlines\nlines\nlines"]
    return [*long, *near, far, long[0], long[2], *odd, f"{long[1]}\n{long[0]}\n{long[3]}"]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts(), 3))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Columns besides the id and the text bear names that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 0.5, 7) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def shingles(text):
    w = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_jaccard_components_equal_all_pairs(docs, rows, empty):
    from ledgerline.llm.jaccard_join import similar_documents

    sets, top = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    top[a] = min(top[a], top[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), top[i]) for i in sets}
    assert len(set(top.values())) < len(top) - 3
    assert similar_documents(empty).count() == 0


def test_sets_that_share_only_a_passage_are_not_moved(spark, monkeypatch):
    """Made-up texts: in each four, two share only a passage and two are near copies."""
    from ledgerline.llm import jaccard_join, links

    words = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    texts = []
    for k in range(20):
        passage, copied = words(f"p{k}", 60), words(f"c{k}", 160)
        texts += [f"{passage} {words(f'a{k}', 100)}", f"{passage} {words(f'b{k}', 100)}", copied, f"{copied} end"]
    compared = []

    def count(pairs, pieces, percent):
        compared.append(pairs.count())
        return links.overlap_links(pairs, pieces, percent)

    monkeypatch.setattr(jaccard_join, "overlap_links", count)
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    assert {r.id: r.component_id for r in found.collect()} == {i: i - (i % 4 == 3) for i in range(80)}
    assert sum(compared) == 20


def test_sketches_keep_every_similar_pair(spark):
    from ledgerline.llm import links

    random = np.random.default_rng(3)
    sets = [random.integers(0, 1 << 45, n) for n in (1, 60, 64, 65, 120, 130, 700)]
    sets += [np.concatenate((s[: round(len(s) * share)], random.integers(0, 1 << 45, round(len(s) * more)))) for s in sets for share, more in ((1, 0.2), (0.9, 0), (0.5, 0.5), (0.2, 0))]
    begins = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    sketches = links.parity_sketches(np.concatenate(sets).astype(np.uint64), begins).to_pylist()
    rows = spark.createDataFrame([(i, len(s), k) for i, (s, k) in enumerate(zip(sets, sketches))], "id long, n long, sketch array<long>")
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)]
    for percent in (20, 80):
        left = {tuple(r) for r in links.possible_links(spark.createDataFrame(pairs, "a long, b long"), rows, percent).collect()}
        common = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
        similar = {p for p, c in common.items() if 100 * c >= percent * (len(sets[p[0]]) + len(sets[p[1]]) - c)}
        assert similar and similar <= left and len(left) < len(pairs)


def test_filters_grow_with_their_ids(spark, monkeypatch):
    from ledgerline.llm import links

    monkeypatch.setattr(links, "FILTER_SLOTS", 1 << 16)
    ids = np.arange(12_000) * 7919
    bits = links.slot_filter(spark.createDataFrame([(int(i),) for i in ids], "id long"))
    assert links.maybe_in(bits, ids).all()
    assert links.maybe_in(bits, ids + 1).mean() < 0.1


def test_texts_reach_python_in_small_batches(spark):
    import pyarrow as pa

    from ledgerline.llm.fertility import good_texts

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows = spark.conf.get(key, None), spark.range(3000, numPartitions=1).selectExpr("id", "'some words' text")
    sizes = lambda: [r.n for r in rows.mapInArrow(lambda batches: (pa.record_batch([pa.array([len(b)])], names=["n"]) for b in batches), "n long").collect()]
    try:
        spark.conf.unset(key)
        good_texts(rows, "model")
        assert sum(sizes()) == 3000 and max(sizes()) <= 1000
        spark.conf.set(key, "1500")  # a limit that the user chose stays
        good_texts(rows, "model")
        assert sizes() == [1500, 1500]
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)


def test_counting_shingles_takes_no_second_table():
    import tracemalloc

    from ledgerline.llm import jaccard_join

    values = np.random.default_rng(3).integers(0, 1 << 45, 50_000).astype(np.uint64)
    values[:20_000] = values[0]
    counts = np.zeros(jaccard_join.SLOTS, np.uint32)
    tracemalloc.start()
    jaccard_join.count_slots(counts, values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (counts == np.bincount((values >> np.uint64(23)).astype(np.int64), minlength=len(counts))).all()
    assert peak < 4 << 20


def test_piece_encoders_forget_what_they_saw(tokenizers):
    from ledgerline.llm.pieces import MODEL, PieceCodec

    codec, text = PieceCodec(f"{tokenizers}/{MODEL}"), np.frombuffer(b" some words", np.uint8)
    first = codec.encoder()
    assert len(first(text, np.array([0, len(text)]))[0]) and len(first.ids)
    assert not len(codec.encoder().ids)


def test_a_group_of_near_copies_stays_together(spark):
    """Each copy has its own changed word, so that two copies are less alike than each is to the original."""
    from ledgerline.llm.jaccard_join import similar_documents

    words = [f"w{i}" for i in range(100)]
    copies = [words] + [words[:i] + [f"own{i}"] + words[i + 1 :] for i in range(10, 90)]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(copies)], "id long, text string")
    assert {r.component_id for r in similar_documents(frame).collect()} == {0}


def test_components_follow_paths_of_any_length(spark, monkeypatch):
    from ledgerline.llm import links

    pairs = [(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)]
    for most in (1000, 10):
        monkeypatch.setattr(links, "ONE_TASK", most)
        label = {r.id: r.label for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
        assert len({label[i] for i in range(41)}) == 1 and label[100] == label[101] != label[0]


def test_repeated_passages_are_cut_once(spark, docs, empty):
    from ledgerline.llm.paragraphs import cut_repeats, repeated_passages

    passage = " ".join(f"p{i}" for i in range(60))
    changed = passage.replace("p59", "other")
    data = [(1, f"first own line\n{passage}", "s"), (2, f"{changed}\nsecond own line", "s"), (3, passage, "s"), (4, "short\nline", "s"), (5, "short\nline", "s"), (6, None, "s")]
    frame = spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in data], "doc_id long, text string, source string, n_chars long")
    got = {(r.id, r.first_word, r.last_word, r.first_id, r.removed) for r in repeated_passages(frame).collect()}
    assert got == {(1, 3, 62, 1, False), (2, 0, 59, 1, True), (3, 0, 59, 1, True)}
    kept = {r.doc_id: (r.text, r.n_chars) for r in cut_repeats(spark, frame, "").collect()}
    assert kept == {1: (data[0][1], len(data[0][1])), 2: ("second own line", 15), 4: ("short\nline", 10), 5: ("short\nline", 10), 6: (None, None)}
    assert repeated_passages(empty).count() == 0


def test_passages_within_lines_equal_a_search_of_all_windows(spark):
    """Texts without full stops or line breaks share passages of 20 to 90 words; some rows come twice."""
    from ledgerline.llm.paragraphs import NEXT, cut_repeats, repeated_passages

    rng = random.Random(9)
    passages = [[f"p{k}w{i}" for i in range(rng.randint(20, 90))] for k in range(25)]
    texts = []
    for i in range(60):
        words = [f"t{i}w{k}" for k in range(rng.randint(5, 200))]
        for passage in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        texts.append(words)
    seen = collections.defaultdict(set)
    for i, words in enumerate(texts):
        for k in range(len(words) - 49):
            seen[tuple(words[k : k + 50])].add(i)
    windows = [(i, k) for i, words in enumerate(texts) for k in range(len(words) - 49) if len(seen[tuple(words[k : k + 50])]) > 1]
    inner = {(i, k + j) for i, k in windows for j in range(NEXT - 1, 50 - NEXT + 1)}  # ends may lack some words
    data = [(i, " ".join(w), len(" ".join(w))) for i, w in enumerate(texts)]
    frame = spark.createDataFrame(data + data[:9], "doc_id long, text string, n_chars long")
    found = repeated_passages(frame).collect()
    covered = {(r.id, w) for r in found for w in range(r.first_word, r.last_word + 1)}
    assert inner and inner <= covered and all(texts[i][w].startswith("p") for i, w in covered)
    assert all(r.last_word - r.first_word + 1 == r.n_words and (r.n_words >= 36 or not r.removed) for r in found)
    cut = {r.doc_id: r.text.split() for r in cut_repeats(spark, frame, "").collect()}
    gone = {(r.id, w) for r in found if r.removed for w in range(r.first_word, r.last_word + 1)}
    assert cut == {i: left for i, words in enumerate(texts) if (left := [x for k, x in enumerate(words) if (i, k) not in gone])}


def test_a_list_is_found_with_and_without_bullets(spark):
    from ledgerline.llm.paragraphs import repeated_passages

    for size in (8, 10):
        lines = [" ".join(f"l{k}w{i}" for i in range(size)) for k in range(7)]
        data = [(1, "\n".join(lines)), (2, "\n".join(f"- {x}" for x in lines))]
        got = {(r.id, r.n_words, r.removed) for r in repeated_passages(spark.createDataFrame(data, "id long, text string")).collect()}
        assert got == {(1, 7 * size, False), (2, 7 * size + 7, True)}


def test_quality_counts_equal_plain_counts(docs, rows, empty, tokenizers):
    from ledgerline.llm.fertility import MODEL, text_quality

    got = {r.id: r for r in text_quality(docs, os.path.join(tokenizers, MODEL)).collect()}
    for i, text in rows:
        text = text or ""
        w, seen, again = WORD.findall(text), set(), 0
        times, inside = collections.Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            inside |= {k, k + 1, k + 2} if times[tuple(w[k : k + 3])] > 1 else set()
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), again, len(inside))
        assert r.base_failed == (len(w) < 50 or 2 * len(inside) > len(w))
    assert text_quality(empty, os.path.join(tokenizers, MODEL)).count() == 0


def test_token_measures_are_those_of_whole_texts(docs, rows, tokenizers):
    import pyarrow as pa
    import sentencepiece

    from ledgerline.llm import textarrays as ta
    from ledgerline.llm.fertility import MODEL, _pieces, text_quality, token_ids

    path = os.path.join(tokenizers, MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [*(t for _, t in rows), "the cat sat", " two  spaces ", "a\n\nb\n c", "▁ x▁  y", "\n▁ z", "▁"]
    for low, high, data, offsets in ta.slices(pa.array(plain)):
        ids, begins = token_ids(_pieces(path)[0], data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [model.encode(t or "") for t in plain[low:high]]
    for r in text_quality(docs, path).collect():
        text = dict(rows)[r.id] or ""
        ids = model.encode(text)
        assert math.isclose(r.chars_per_token, len(text) / max(1, len(ids)))
        assert math.isclose(r.byte_share, sum(map(model.is_byte, ids)) / max(1, len(ids)))


def test_shuffled_letters_fail_in_their_own_script(spark, tokenizers):
    """Clean texts are from the Universal Declaration of Human Rights; the others are their letters shuffled for the test."""
    from ledgerline.llm.fertility import MODEL, text_quality

    clean = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, провозглашенными настоящей Декларацией, без какого бы то ни было различия, как-то в отношении расы, цвета кожи, пола, языка, религии, политических или иных убеждений.",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης. Κάθε άνθρωπος δικαιούται να επικαλείται όλα τα δικαιώματα και όλες τις ελευθερίες που προκηρύσσει η παρούσα Διακήρυξη, χωρίς καμία απολύτως διάκριση, ειδικότερα ως προς τη φυλή, το χρώμα, το φύλο, τη γλώσσα, τις θρησκείες.",
    ]
    rng, data = random.Random(5), []
    for text in clean:
        letters = [c for c in text if c != " "]
        rng.shuffle(letters)
        data += [text, "".join(c if c == " " else letters.pop() for c in text)]
    got = text_quality(spark.createDataFrame(list(enumerate(data)), "id long, text string"), os.path.join(tokenizers, MODEL)).orderBy("id").collect()
    assert [(r.script, r.kept) for r in got] == [("cyrillic", True), ("cyrillic", False), ("greek", True), ("greek", False)]


def test_token_files_give_back_every_id(spark, docs, rows, empty, tokenizers, tmp_path):
    import tokenizers as library

    from ledgerline.llm import token_files as T

    path = os.path.join(tokenizers, T.TOKENIZER)
    model = library.Tokenizer.from_file(path)
    T.write_token_files(docs, path, str(tmp_path / "a"))
    at, expected = 0, {}
    for i, text in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        at += len(ids)
    assert {r.id: (r.start, r.n_tokens, r.ids_crc32, r.ids) for r in T.read_token_files(spark, str(tmp_path / "a")).collect()} == expected
    T.write_token_files(empty, path, str(tmp_path / "b"))
    assert T.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_special_tokens_in_a_text_keep_their_id(spark, tokenizers, tmp_path):
    import tokenizers as library

    from ledgerline.llm import token_files as T

    path, text = os.path.join(tokenizers, T.TOKENIZER), "one.<|endoftext|> Two <|endoftext|>\nthree"
    T.write_token_files(spark.createDataFrame([(1, text)], "id long, text string"), path, str(tmp_path / "a"))
    expected = library.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert T.read_token_files(spark, str(tmp_path / "a")).first().ids == [*expected, 0] and 50256 in expected


def test_the_pipeline_runs_whole(spark, tmp_path):
    """Copies, nulls, repeated passages and an extra column with a name used inside; prose made up for the test."""
    import corpus_pipeline

    rng = random.Random(8)
    words = "the a one this river town market people slowly opened near under bridge because winter light trade early morning records show many small boats came with grain and wool from upper valley".split()
    prose = lambda n: " ".join(rng.choice(words) + ("." if k % 9 == 8 else "") for k in range(n))
    shared = prose(80)
    texts = [prose(120) for _ in range(30)] + [f"{prose(70)}\n{shared}\n{prose(60)}" for _ in range(3)]
    texts += [texts[0], texts[1] + " end", None, "", "### $$$ ###", "too short"]
    rows = [(i, t, "en", None if i % 5 == 0 else "web" if i % 3 else "books", len(t or ""), "x", -1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, gone string, slot int").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == set(range(33)) and all(r.intact for r in out.values())
    assert sorted((r.slot, r.place) for r in out.values()) == sorted({(r.slot, r.place) for r in out.values()})
    assert out[30].n_pieces - out[31].n_pieces > 50 and out[30].n_pieces - out[32].n_pieces > 50


def test_pieces_decode_to_the_text(docs, rows, empty, tokenizers):
    import sentencepiece

    from ledgerline.llm.pieces import MODEL, PieceCodec, decode_pieces, encode_pieces

    plain = {i: t or "" for i, t in rows if "▁" not in (t or "")}
    path = os.path.join(tokenizers, MODEL)
    encoded = encode_pieces(docs, path)
    assert {r.id: r.text for r in decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in rows}
    assert encoded.where("not intact").count() == 0 == encode_pieces(empty, path).count()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.id: r.ids for r in encoded.collect() if r.id in plain} == {i: model.encode(t) for i, t in plain.items()}
    codec = PieceCodec(path, ranked=False)  # the same scores, taken for log probabilities
    scores = {p: v for p, v in ((k, codec.automaton.get(k)) for k in codec.automaton.keys())}
    for word in ("▁there", "▁abcde", "▁hello"):
        best = {0: 0.0}
        for end in range(1, len(word) + 1):
            best[end] = max(best[k] + scores[word[k:end]][1] for k in range(end) if word[k:end] in scores)
        ids = codec.encode(word.replace("▁", " "))
        by_id = {v[2]: v[1] for v in scores.values()}
        assert math.isclose(sum(by_id[i] for i in ids), best[len(word)])


def test_licence_notices_with_errors(spark, docs, rows):
    from ledgerline.llm.license_scan import find_licenses

    data = [(1, "É Released under the MIT License. Under the mit license"), (2, "Licensd under the Apache Licence, Version 2.0"), (3, "cc-by\nNC"), (4, "a mitten under the license"), (5, None)]
    got = {r.id: r for r in find_licenses(spark.createDataFrame(data, "id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].score) == (2, 2, 6, "mit", 1.0)
    assert (got[2].base_labels, got[2].labels) == ("", "apache-2") and 0.8 < got[2].score < 1
    assert (got[3].base_labels, got[4].labels, got[5].labels, got[5].n_words, got[5].first_word) == ("cc-by-nc", "", "", 0, None)
    assert find_licenses(docs).count() == len(rows)


def test_adjacent_notices_are_all_found():
    from ledgerline.llm.license_scan import NOTICES, NoticeSearch

    # The typing errors are made up for the test.
    text = "all rights reservd. all rights resrved. all rights reserved"
    found = NoticeSearch(NOTICES)(text)
    assert [text[a:b] for a, b, _, _ in found] == text.split(". ") and [x[3] == 1 for x in found] == [False, False, True]


def test_class_model_beats_word_frequencies_on_held_out_texts(spark, docs, rows, empty):
    from ledgerline.llm.class_model import score_texts

    rng = random.Random(1)
    tongues = [[f"{c}{i}" for i in range(30)] for c in "abcd"]
    frame = spark.createDataFrame([(i, " ".join(rng.choices(tongues[i % 4], k=60))) for i in range(120)], "id long, text string")
    held = score_texts(frame, "id % 5 <> 0").where("held_out").collect()
    assert len(held) == 24 and sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    token = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in rows}
    seen = collections.Counter(w for i, t in token.items() if i % 2 for w in t)
    total = sum(seen.values())
    for r in score_texts(docs, "id % 2 = 1").collect():
        t = token[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(t), sum(seen[w] > 0 for w in t), total, r.id % 2 == 0)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t), rel_tol=1e-9)
    assert score_texts(empty, "id > 0").count() == 0


def test_rare_words_have_classes_of_their_own(spark, monkeypatch):
    """Made-up words of four kinds that all end alike; most are too rare to start a class."""
    from ledgerline.llm import class_model

    rng = random.Random(6)
    kinds = [[f"{c}{i}same" for i in range(500)] for c in "abcd"]
    frame = spark.createDataFrame([(i, " ".join(rng.choices(kinds[i % 4], k=80))) for i in range(500)], "id long, text string").repartition(3)
    results = []
    for table in (1 << 18, 50):
        monkeypatch.setattr(class_model, "TABLE", table)
        results.append(sorted(class_model.score_texts(frame, "id % 5 <> 0").collect()))
    assert sum(r.score - r.base_score for r in results[0] if r.held_out) > 0.4 * sum(r.n_tokens for r in results[0] if r.held_out)
    for one, other in zip(*results):
        assert one[:5] == other[:5] and math.isclose(one.score, other.score, rel_tol=1e-9)


def test_lexicon_finds_disguised_words(spark, empty):
    from ledgerline.llm.toxicity import learn_lexicon, score_toxicity

    rng = random.Random(2)
    plain = lambda: " ".join(f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(20))
    labelled = [(plain() + (" you idiot" if k % 4 == 0 else " you"), int(k % 4 == 0)) for k in range(200)] + [(None, 0), ("odd", None)]
    lexicon = learn_lexicon(spark.createDataFrame(labelled, "text string, toxic int"))
    assert " idiot " in lexicon and " you " not in lexicon
    # Made-up insults and their disguises.
    data = [(1, "an 1d10t wrote this"), (2, "an іdіоt wrote this"), (3, "this is idiot proof"), (4, "a kind text"), (5, None), (6, "")]
    got = {r.id: r.score for r in score_toxicity(spark.createDataFrame(data, "id long, text string"), lexicon).collect()}
    assert got[1] >= 0.5 and got[2] >= 0.5 and [got[i] for i in (3, 4, 5, 6)] == [0, 0, 0, 0]
    assert learn_lexicon(empty.selectExpr("text", "1 as toxic")) == {} and score_toxicity(empty, {}).count() == 0


def test_mixing_stays_within_one_block_of_the_weights(spark, empty):
    from ledgerline.llm.mixing import mix_sources

    sizes = {"a": 900, "b": 300, None: 100, "c": 5}
    data = [(s, i) for s, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame([(k, s) for k, (s, _) in enumerate(data)] + [(0, "a")], "doc_id long, source string")
    got = mix_sources(frame, {"a": 6, "b": 3, "\0": 1, "c": 1}, block_rows=2).collect()
    assert len(got) == len(data) + 1
    weights = {"a": 6, "b": 3, "\0": 1, "c": 1}
    blocks = {(r.source or "\0", r._block): r._slot for r in got}
    assert len(set(blocks.values())) == len(blocks)
    for (source, block), slot in blocks.items():
        assert block * 11 // weights[source] <= slot < -(-(block + 1) * 11 // weights[source])
    assert mix_sources(empty.withColumnRenamed("label", "source")).count() == 0


def test_slots_follow_the_exact_weights_however_many_sources(spark):
    from ledgerline.llm.mixing import block_slots, mix_sources

    cases = [({"a": 0.9, "b": 0.1}, 20_000), ({"big": 0.5} | {f"s{i}": 0.5 / 599 for i in range(599)}, 6_000), ({f"s{i}": i**0.5 for i in range(1, 40)}, 3_000)]
    for weights, slots in cases:
        total, done = sum(weights.values()), collections.Counter()
        blocks = {s: int(slots * w / total) + 1 for s, w in weights.items()}
        for source, block, slot in block_slots(weights, blocks):
            assert block == done[source]
            done[source] += 1
            if slot < slots and (slot % 97 == 0 or len(weights) < 3):
                assert all(abs(done[s] - (slot + 1) * w / total) < 1 + 1e-9 for s, w in weights.items())
        assert done == blocks
    assert list(block_slots({"a": 1, "b": 0}, {"a": 2, "b": 2})) == [("a", 0, 0), ("a", 1, 1), ("b", 0, 2), ("b", 1, 3)]
    many = spark.range(1_200).selectExpr("id as doc_id", "cast(id as string) as source")
    assert sorted(r._slot for r in mix_sources(many).collect()) == list(range(1_200))


def test_encoded_documents_are_in_mixed_order(spark, tokenizers, tmp_path):
    """The files are read again in another order than they were written."""
    from ledgerline.llm.mixing import mix_documents
    from ledgerline.llm.pieces import encode_documents

    frame = spark.range(400).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 4 = 0, 'a', 'b') as source")
    mixed = mix_documents(spark, frame, "")
    order = [r.doc_id for r in mixed.collect()]
    encode_documents(spark, mixed.repartition(7), "").write.parquet(str(tmp_path / "ids"))
    got = spark.read.parquet(str(tmp_path / "ids")).orderBy("slot", "place").collect()
    assert [r.doc_id for r in got] == order == [r.doc_id for r in encode_documents(spark, mixed.repartition(7), "").collect()]
    assert all(r.n_pieces == len(r.ids) > 0 for r in got)


def test_nearest_vectors_equal_brute_force(spark):
    from ledgerline.llm.kmeans_tree import nearest

    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(150, 6)), 2, axis=0).round(3)
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)] + [(900, None, 1.0), (920, [0.0] * 6, 1.0), (940, [math.nan] * 6, 1.0), (960, [None] * 6, 1.0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    got = collections.defaultdict(list)
    for r in nearest(frame, "vec_id % 20 = 0", 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for q in range(0, 300, 20):
        near = np.round(x @ x[q], 12)
        assert got[q] == [i for i in np.lexsort((np.arange(300), -near)) if i != q][:5]
    assert set(got) == set(range(0, 300, 20))
    assert nearest(frame.limit(0), "true").count() == 0


def test_later_leaves_return_only_nearer_vectors(spark, monkeypatch):
    """Made-up vectors without any structure, for which most leaves must be visited."""
    from ledgerline.llm import kmeans_tree

    x = np.random.default_rng(8).normal(size=(3000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(kmeans_tree, "LEAF_ROWS", 40)
    sizes, write = [], kmeans_tree.written

    def count(df, kind):
        out = write(df, kind)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(kmeans_tree, "written", count)
    got = collections.defaultdict(set)
    for r in kmeans_tree.nearest(frame, "vec_id % 100 = 0", 10).collect():
        got[r.query_id].add(r.vec_id)
    true = {q: set(np.argsort(-(x @ x[q]))[:11].tolist()) - {q} for q in range(0, 3000, 100)}
    assert sum(len(got[q] & set(sorted(true[q], key=lambda i: -(x[i] @ x[q]))[:10])) for q in true) >= 0.9 * 300
    assert len(sizes) > 1 and sum(sizes) < 30 * 10 * 12
