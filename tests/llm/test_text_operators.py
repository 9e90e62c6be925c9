"""Corpus operators on small made-up texts, against brute force and the tokenizer library."""

import hashlib
import math
import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiloom.llm import language, mixing, near_documents, packing, repeats, sharding, token_counts, token_files
from kpiloom.llm.encoding import ByteEncoder, WordEncoder, vocabulary_file

SCHEMA = "doc_id long, text string, lang string, source string, n long, size long, component_id string"


def made_up_texts():
    """Invented word salad with copies, near copies and shared passages, and odd texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé,.") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base = some(70), some(120)
    texts = [None, "", "  \n ", "one", "One", "a b c", "<|endoftext|> x<|endoftext|>", "word\x0b\x1c  twice\n \n", "x" * 5000, " ".join(some(6000))]
    texts += [" ".join(some(rng.randint(1, 60)) + passage + some(rng.randint(0, 30))) for _ in range(6)]
    for i in range(12):
        near = list(base)
        for _ in range(i // 2):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    return texts + [" ".join(some(rng.randint(1, 90))) for _ in range(30)] + [texts[-1]] * 3


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "xx", ["b", "a", None][i % 3], 1, 2, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoders_equal_the_library(texts):
    every = [t or "" for t in texts] + [f"a{chr(c)}b {chr(c) * 2} " for c in range(1, 0x3000)]
    for name, kind in (("byte_bpe_50k.json", ByteEncoder), ("word_bpe_49k.json", WordEncoder)):
        path = vocabulary_file(name)
        want = Tokenizer.from_file(path).encode_batch(every, add_special_tokens=False)
        assert [e.ids for e in want] == [ids.tolist() for ids in kind(path).encode(every)]


def test_token_counts(docs, texts, no_docs):
    library = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()}
    assert got == {i * 3: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(no_docs).count() == 0


def test_near_documents_equal_all_pairs(spark, docs, texts, no_docs):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents.similar_groups(spark, docs, 4).collect()}
    assert got == {i * 3: (len(s), root[i] * 3) for i, s in enumerate(sets)}
    assert near_documents.keep_one_of_each(spark, docs, 4).columns == docs.columns
    assert near_documents.similar_groups(spark, no_docs).count() == 0


def test_large_lists_in_blocks_give_the_same_groups(spark, docs, monkeypatch):
    whole = sorted(near_documents.similar_groups(spark, docs, 4).collect())
    monkeypatch.setattr(near_documents, "LIST_BLOCK", 3)
    monkeypatch.setattr(near_documents, "FAMILY_BLOCK", 300)
    assert sorted(near_documents.similar_groups(spark, docs, 4).collect()) == whole


@pytest.mark.parametrize("busy", [20_000, 2])
def test_repeats_equal_word_by_word_search(spark, docs, texts, no_docs, monkeypatch, busy):
    monkeypatch.setattr(repeats, "BUSY", busy)
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = (t or "").encode().split()
        keep = [True] * len(w)
        own = [tuple(w[p : p + 50]) for p in range(len(w) - 49)]
        for p, window in enumerate(own):
            if window in seen:
                keep[p : p + 50] = [False] * 50
        seen.update(own)
        want[i * 3] = (len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep) if k).decode())
    got = repeats.without_repeats(spark, docs, respace=True)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want
    assert sum(v[1] for v in want.values()) > 500
    assert repeats.without_repeats(spark, no_docs).count() == 0


def test_packing(spark, docs, texts, no_docs):
    rows = packing.packed_documents(spark, docs, capacity=256, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 256
    assert rows.sequence_id.nunique() <= packing.least_sequences(rows.length.to_numpy(), 256) + 1
    encode = ByteEncoder(vocabulary_file("byte_bpe_50k.json")).encode
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.append(encode([texts[i // 3] or ""])[0], 0)
        assert np.concatenate(own.ids.to_list()).tolist() == ids.tolist()
        assert (own.length[1:] == 256).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    assert packing.packed_documents(spark, no_docs).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 33, rng.integers(1, 60))
        sequence, _ = packing.best_fit_decreasing(lengths, 32)
        assert np.bincount(sequence, lengths).max() <= 32
        assert packing.least_sequences(lengths, 32) <= sequence.max() + 1
    assert packing.least_sequences(np.array([17] * 5), 32) == 5


def test_partitions_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION", 150)
    rng = np.random.default_rng(3)
    lengths = np.append(rng.integers(1, 101, 1_500), [100, 100, 1])
    pieces = spark.createDataFrame([(i // 2, i % 2, int(n)) for i, n in enumerate(lengths)], "item long, piece int, length long").cache()
    used = []
    for rounds in (0, 4):
        rows = packing.pack(spark, pieces, 100, rounds).join(pieces, ["item", "piece"]).toPandas().sort_values(["sequence_id", "offset"])
        ends = rows.groupby("sequence_id").length.cumsum()
        assert len(rows) == len(lengths) == len(rows[["item", "piece"]].drop_duplicates())
        assert (ends - rows.length == rows.offset).all() and ends.max() <= 100
        used.append(rows.sequence_id.nunique())
    assert packing.least_sequences(lengths, 100) <= used[1] < used[0]


def fewest(lengths, capacity, rooms=()):
    """Fewest sequences for a few lengths, by trying every place for each."""
    if not lengths:
        return len(rooms)
    size, rest = lengths[0], lengths[1:]
    tries = [fewest(rest, capacity, (*rooms[:i], room - size, *rooms[i + 1 :])) for i, room in enumerate(rooms) if room >= size]
    return min([*tries, fewest(rest, capacity, (*rooms, capacity - size))])


def test_small_packings_against_every_possible_one():
    rng = np.random.default_rng(4)
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(1, 8))
        best = fewest(lengths.tolist(), 20)
        assert packing.least_sequences(lengths, 20) <= best <= packing.best_fit_decreasing(lengths, 20)[0].max() + 1 <= best + 1


def test_token_files_round_trip(spark, docs, texts, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 3_000)
    token_files.write_token_blocks(docs, str(tmp_path / "blocks"))
    got = {r.doc_id: r for r in token_files.read_token_blocks(spark, str(tmp_path / "blocks")).collect()}
    library, start = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json")), 0
    for i, t in enumerate(texts):
        ids, row = library.encode(t or "", add_special_tokens=False).ids + [1], got[i * 3]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_blocks(no_docs, str(tmp_path / "none"))
    assert token_files.read_token_blocks(spark, str(tmp_path / "none")).count() == 0
    ids = np.random.default_rng(0).integers(0, 2**32, 70_000, dtype=np.uint32)
    assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()


def test_mixing(spark, docs, texts, no_docs):
    rows = mixing.mix(spark, docs).toPandas()
    assert dict(zip(rows.doc_id, rows["size"])) == {i * 3: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert (rows.taken == rows["size"] * rows.copies).all() and rows.copies.max() <= 2
    assert abs(rows.taken.sum() - 1.5 * rows["size"].sum()) <= rows["size"].max()
    again = mixing.mix(spark, docs.repartition(5)).toPandas()
    assert dict(zip(rows.doc_id, rows.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mix(spark, no_docs).count() == 0 and mixing.mixed(spark, docs).columns == docs.columns


def test_mix_equals_queues_worked_off_one_document_at_a_time(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)) + f" {i}", rng.choice(["a", "b", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.doc_id: r for r in mixing.mix(spark, docs).collect()}
    turn = {r.doc_id: r.turn for r in docs.select("doc_id", F.xxhash64("doc_id", F.xxhash64("text"), F.lit("queue")).alias("turn")).collect()}
    slices, sent = 64, []
    for source in {r[2] for r in rows}:
        queue = sorted((r[0] for r in rows if r[2] == source), key=lambda i: ((turn[i] % 2**64 >> 16) % slices, turn[i]))
        words = 0
        for round_ in range(2):
            for i in queue:
                words += mixed[i].size
                sent.append((words / mixed[i].target, turn[i], i))
    budget, taken = 1.5 * sum(len(t.split()) for _, t, _ in rows), dict.fromkeys(mixed, 0)
    for _, _, i in sorted(sent):
        if (budget := budget - mixed[i].size) < 0:
            break
        taken[i] += mixed[i].size
    assert taken == {i: r.taken for i, r in mixed.items()}
    for source in {r[2] for r in rows}:
        own = [r for r in mixed.values() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * 31


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 50)], "source string, source_size long")
    # Budget 390, weights 5, 2, 1, 5. a is full at 20; b, c and the last share 370 by 2, 1, 5,
    # which fills the last at 100 and leaves 270: b takes 180 and c 90.
    assert {r.source: round(r.target, 6) for r in mixing.targets(sizes).collect()} == {"a": 20, "b": 180, "c": 90, None: 100}


def test_sharding(spark, docs, texts, no_docs):
    tree = sharding.even_tree(2, 3, 4)
    ids = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.assign(spark, ids, tree, sharding.with_shard(tree, 24)).toPandas()
    assert rows.groupby("shard").size().between(1_050, 1_450).all() and rows["shard"].nunique() == 24
    moved = rows[rows["shard"] != rows.grown_shard]
    assert (moved.grown_shard == 24).all() and 1_000 < len(moved) < 1_400
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in rows.groupby("shard"))
    heavy = {**tree, "region1": {**tree["region1"], "rack0": dict.fromkeys(tree["region1"]["rack0"], 2.0)}}
    after = sharding.shard_of(ids, "doc_id", heavy, "after").toPandas().set_index("doc_id").after
    before = rows.set_index("doc_id")["shard"]
    changed = before[before != after.loc[before.index]]
    assert not ((changed < 12) & (after.loc[changed.index] < 12)).any()  # region 0 keeps its order
    assert sharding.assign(spark, docs, tree).count() == len(texts) and sharding.assign(spark, no_docs, tree).count() == 0


def drawn(key, weights):
    """The name with the least weighted draw, hashed outside Spark."""
    def draw(name):
        seed = xxhash.xxh64(key.encode(), seed=42).intdigest()
        chance = ((xxhash.xxh64(name.encode(), seed=seed).intdigest() >> 11) + 1) / (2**53 + 1)
        return -math.log(chance) / weights[name]
    return min(weights, key=draw)


def test_shards_equal_a_descent_in_plain_python(spark, docs, texts):
    tree = {"x": {"r": {0: 1.0, 1: 2.0}, "s": {2: 1.0}}, "y": {"r": {3: 3.0, 4: 0.5}}}
    rows = sharding.assign(spark, docs, tree).collect()
    for r in rows:
        key, data = str(r.doc_id), (texts[r.doc_id // 3] or "").encode()
        region = drawn(key, {n: sum(sum(s.values()) for s in racks.values()) for n, racks in tree.items()})
        rack = drawn(key, {f"{region}/{n}": sum(s.values()) for n, s in tree[region].items()})
        shard = drawn(key, {f"{rack}/{n}": w for n, w in tree[region][rack.split("/")[1]].items()})
        assert (r.size, r.text_crc32, r.shard) == (len(data) + 8, zlib.crc32(data), int(shard.split("/")[2]))
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_language_on_held_out_texts(spark, sf001, no_docs):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.97
    model = language.train(spark, no_docs)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (None, "word")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(spark, odd, model).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4}
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.01]])
    lattice = language._Lattice(["▁ab", "▁z"], language._PieceIndex(pieces))
    total = 0.1 * 0.2 * 0.3 + 0.1 * 0.15 + 0.05 * 0.3
    assert np.allclose(lattice.chances(chances)[:, 0], [total, 0.1 * 0.01])
    assert np.allclose(np.exp(lattice.forward(np.log(chances))[[3, 2], [0, 1], 0]), [total, 0.1 * 0.01])
    assert np.allclose(np.exp(lattice.backward(np.log(chances))[0, :, 0]), [total, 0.1 * 0.01])


@pytest.mark.parametrize("stretch", [20_000, 30, 31])
def test_long_words_are_scored_as_a_whole(monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH", stretch)
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "aba": 4}
    chances = np.array([[0.1, 0.2], [0.2, 0.1], [0.3, 0.1], [0.15, 0.3], [0.05, 0.2], [1e-7, 1e-7]])
    words = ["▁" + "ab" * 5, "▁" + "ab" * 20, "▁" + "ab" * 45 + "z" * 60]

    def plain(word):  # exact sums over all segmentations, as fractions of integers
        reach = [[Fraction(1)] * 2]
        for j in range(1, len(word) + 1):
            some = [(i, pieces.get(word[i:j], 5 if i == j - 1 else None)) for i in range(max(0, j - 3), j)]
            reach.append([sum(reach[i][k] * Fraction(chances[p, k]) for i, p in some if p is not None) for k in (0, 1)])
        return [math.log(x.numerator) - math.log(x.denominator) for x in reach[-1]]

    found = language.log_chances(words, language._PieceIndex(pieces), chances)
    for word in words:
        assert np.allclose(found[word], plain(word))


def test_digits_are_no_letters(spark):
    assert language.words_in("²x ½① a1b Ⅷ\u00aa_") == ["▁x", "▁a", "▁b", "▁\u00aa"]
    texts = ["²", "½ ①", "x²", "12", None, "語", "_ª"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    has = {r.doc_id for r in docs.where(language.has_letters("text")).collect()}
    assert has == {i for i, t in enumerate(texts) if any(map(str.isalpha, t or ""))} == {2, 5, 6}


def test_digest_of_kept_words(spark, odd):
    rows = repeats.repeated_passages(spark, odd).where("n_words = 0").collect()
    assert rows and {r.kept_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}
