"""The whole way from documents to token sequences, on small made-up texts."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from kpiloom.llm import language, mixing, near_documents
from kpiloom.llm.encoding import vocabulary_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    """Invented word salad, no two texts alike."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choice(words) for _ in range(n)) for n in (1_500, 3, 40, 90, 200, 350, 10, 60, 700, 25)]


def test_result_holds_the_training_sequences(spark, tmp_path):
    texts = made_up_texts()
    rows = [(i, t, "xx", "web", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["sequence_id", "offset"])
    assert [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in pieces.ids] == pieces.ids_crc32.to_list()
    sequences = [np.concatenate(own.to_list()) for _, own in pieces.groupby("sequence_id").ids]
    assert max(map(len, sequences)) <= 2048
    library = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    whole = {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert set(pieces.doc_id) == set(whole)
    place = {s: i for i, s in enumerate(pieces.sequence_id.unique())}
    for p in pieces.itertuples():
        assert sequences[place[p.sequence_id]][p.offset : p.offset + p.length].tolist() == whole[p.doc_id][p.start : p.start + p.length]


def test_unlabelled_documents_with_letters_stay(spark):
    texts = [None, "", "12 !", "_ 3", "word", "é1", "语言", "x²", "²", "\n\nb"]
    docs = spark.createDataFrame([(i, t, None, "web", 0) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if language.words_in(t or "")} >= {4, 5, 6, 7, 9}


def test_unwanted_languages_go(spark):
    rng = random.Random(2)
    letters = {"one": "abcde", "two": "vwxyz"}
    made_up = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(20))
    rows = [(i, made_up(lang), lang, "web", 0) for i, lang in enumerate(["one", "two"] * 30)]
    rows += [(100, made_up("one"), None, "web", 0), (101, made_up("two"), "one", "web", 0), (102, "² 12", "one", "web", 0), (103, None, "one", "web", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "", languages=("one",)).collect()}
    assert kept == {*range(0, 60, 2), 100}
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {*range(60), 100, 101}


def test_copies_and_passages_leave_once(spark, tmp_path):
    """A near copy goes as a whole, a shared passage from the later document, and the rest stays."""
    texts = made_up_texts()
    passage = texts[0].split()[:80]
    rows = [texts[5], texts[5] + " more", " ".join(passage + texts[3].split()), " ".join(texts[4].split() + passage), texts[5], None, ""]
    spark.createDataFrame([(i, t, "xx", "web", 0) for i, t in enumerate(rows)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == {0: rows[0], 2: rows[2], 3: texts[4].strip()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {0, 2, 3}
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []


def test_rows_with_repeated_or_missing_ids_are_documents_of_their_own(spark):
    a, b, c, d = made_up_texts()[2:6]
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c), (3, d), (2, d)]
    docs = spark.createDataFrame([(i, t, "xx", "web", 0) for i, t in rows], SCHEMA)
    kept = near_documents.keep_one_of_each(spark, docs)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, a), (1, b), (None, c), (2, d)} and kept.count() == 4
    words = sum(len(r.text.split()) for r in mixing.mixed(spark, docs).collect())
    assert words == mixing.mix(spark, docs).agg({"taken": "sum"}).first()[0]


def test_passages_go_row_by_row_where_ids_repeat_or_miss(spark):
    a, b, c, d = (t.split() for t in made_up_texts()[3:7] if len(t.split()) > 9)
    passage = made_up_texts()[0].split()[:80]
    rows = [(5, a + passage), (1, b), (1, passage + c), (None, d + passage), (None, d[:5]), (9, c[:8] + passage)]
    docs = spark.createDataFrame([(i, " ".join(t), "xx", "web", 0) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.distinct_passages(spark, docs, "")
    want = [(5, a + passage), (1, b), (1, c), (None, d), (None, d[:5]), (9, c[:8])]
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(str((i, " ".join(t))) for i, t in want)
