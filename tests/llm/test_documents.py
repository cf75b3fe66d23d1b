"""Corpus operators on small made-up documents: NULL, empty, repeated and odd rows."""

import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlake.llm import decontaminate, exact_dedup, language_id, near_dedup, piece_encoding, sharding, token_counts, training_order
from listenlake.llm.vocabulary import read_vocabulary, unigram_model

STORY = " ".join(f"word{n} and" for n in range(40))
TEXTS = [None, "", " \n", "one", STORY, STORY, STORY.replace("word7 ", "changed "), STORY.upper() + " end", "é ü 日本語 🙂", "a  b   c ", "x" * 5000, "." * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", "clash") for n, text in enumerate(TEXTS)] + [(4, STORY, None, None), (None, "no id", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_contamination_matches_a_word_by_word_search(spark, docs):
    items = [(1, " ".join(STORY.split()[10:30])), (2, "ONE!"), (3, None), (None, "no id"), (1, "x y z")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = decontaminate.find_benchmark(docs, benchmark).collect()
    blocks = decontaminate.find_benchmark(docs, benchmark, block_bytes=40).collect()
    key = lambda row: str(row)
    assert sorted(whole, key=key) == sorted(blocks, key=key)
    found = by_id(decontaminate.contamination_report(docs, benchmark))
    assert [found[n].n_hit for n in (0, 1, 3, 4)] == [0, 0, 1, 20]
    assert found[4].n_words == 80 and found[4].n_items == 1
    assert found[None].n_hit == 2 and found[None].n_items == 0
    assert len(whole) == len(TEXTS) + 2
    assert not decontaminate.contamination_report(docs, benchmark.limit(0)).where("contaminated").count()


def test_exact_groups_ignore_white_space_and_keep_the_longest(docs):
    rows = exact_dedup.exact_groups(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {(row.doc_id, row.keep_id, row.group_size) for row in rows if row.doc_id in (0, 1, 2, 4, 5)} == {(0, 2, 3), (1, 2, 3), (2, 2, 3), (4, 4, 3), (5, 4, 3)}
    assert sum(row.kept for row in rows) == len({re.sub(r"[ \t-\r]", "", text or "") for text in [*TEXTS, "no id"]})
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_fingerprints_of_parts_combine():
    left, right = b"abc" * 3000, b"xyz" * 5
    split = lambda value: (value >> 31, value & (1 << 31) - 1)
    joined = exact_dedup.combine(split(exact_dedup.fingerprint(left)), split(exact_dedup.fingerprint(right)), len(right))
    assert joined == split(exact_dedup.fingerprint(left + right))


def test_texts_that_share_a_fingerprint_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "aaa"), (2, "bbb"), (3, "bbb")], "doc_id long, text string")
    keys = docs.select("doc_id", F.xxhash64("text").alias("original"), F.lit(1).alias("print"), F.lit(3).alias("n_bytes"))
    assert exact_dedup._false_matches(docs, keys).count() == 1
    assert exact_dedup._false_matches(docs.where("doc_id > 1"), keys.where("doc_id > 1")).count() == 0


def test_near_groups_match_all_pairs(docs):
    groups = near_dedup.near_groups(docs).collect()
    assert {row.class_id for row in groups if row.doc_id in (4, 5, 6, 7)} == {4}
    assert [row.class_size for row in groups if row.doc_id in (0, 1, 2, 3)] == [1, 1, 1, 1]
    assert sum(row.kept for row in groups) == len(groups) - 4
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def test_near_copies_within_a_template_are_all_found(spark):
    # Pairs are 0.802 alike, and documents of different pairs 0.75.
    run = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(2 * pair + half, f"{run('t', 604)} {run(f'p{pair}', 19)} {run(f'q{pair}h{half}', 77)}") for pair in range(150) for half in range(2)]
    groups = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((row.class_id, row.class_size) == (row.doc_id // 2 * 2, 2) for row in groups)


def test_repeated_lines_do_not_hide_near_copies(spark):
    # One text of each pair adds a block of a fifth of its shingles, many times over.
    run = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(2 * pair + longer, f"{run(f'p{pair}', 1000)} {(run(f'q{pair}', 200) + ' ') * 100 * longer}") for pair in range(20) for longer in range(2)]
    groups = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((row.class_id, row.class_size) == (row.doc_id // 2 * 2, 2) for row in groups)


def test_near_copies_without_or_with_repeated_ids_are_compared_by_their_own_texts(spark):
    run = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    copies = [run(name, 200) + end for name in "abcd" for end in ("", " more")]
    others = [f"{run(name, 165)} {run(name + end, 35)}" for name in "efgh" for end in "yz"]  # 0.7 alike
    for doc_id in (None, 7):
        groups = near_dedup.near_groups(spark.createDataFrame([(doc_id, text) for text in copies + others], "doc_id long, text string")).collect()
        assert sorted(row.class_size for row in groups) == [1] * 8 + [2] * 8


def test_registers_estimate_similarity():
    words = [str(n).encode() for n in range(1200)]
    owner, hashes, counts = near_dedup.shingles([words[:1000], words[200:]])
    found = near_dedup.signatures(owner, hashes, counts.astype(float), 2, 4000)
    assert abs((found[0] == found[1]).mean() - 796 / 1196) < 0.04


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(n, "t" * (n % 37) + str(n % 150)) for n in range(600)] + [(600, None), (601, None)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    texts = dict(rows)
    sizes, slots, homes = {}, {}, {}
    for row in placed:
        assert row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode())
        sizes[row.shard] = sizes.get(row.shard, 0) + row.size
        slots.setdefault(row.shard, []).append(row.slot)
        homes.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 200
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values())


def test_packing_needs_no_more_bins_than_the_best_packing():
    for sizes in itertools.combinations_with_replacement((7, 5, 4, 3), 5):
        best = min(max(sum(size for size, at in zip(sizes, where) if at == shard) for shard in range(2)) for where in itertools.product(range(2), repeat=5))
        packed = sharding.pack_evenly(list(sizes), 2)
        assert max(sum(size for size, at in zip(sizes, packed) if at == shard) for shard in range(2)) <= best * 7 / 6 + 1


def test_pieces_are_the_best_segmentation_and_decode_exactly(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=unigram_model())
    vocabulary = read_vocabulary()
    encoded = piece_encoding.encode(docs, listed_words=10).cache()
    found, counts = by_id(encoded), by_id(token_counts.count_tokens(docs))
    for n, text in enumerate(TEXTS):
        assert counts[n].n_tokens == len(found[n].ids)
        assert by_id(piece_encoding.decode(encoded))[n].text == (text or "") if n in (0, 8, 9) else True
    score = lambda ids: sum(vocabulary.pieces[library.id_to_piece(i)][0] for i in ids)
    for word in ("the", "iebezu", "thear"):
        best = library.nbest_encode_as_ids(word, 2)[0]
        walked = next(token_counts.Trie(vocabulary).walk(["▁" + word]))
        assert score(best) == score([vocabulary.pieces[piece][1] for piece in _pieces(*walked[:2])])


def test_every_document_is_decoded_and_compared(spark, docs):
    rows = piece_encoding.encode_and_decode(docs, read_vocabulary()).collect()
    assert len(rows) == len(TEXTS) + 2 and all(row.decodes for row in rows)
    blank = spark.createDataFrame([(1, "a▁b"), (2, "a b")], "doc_id long, text string")
    assert {row.doc_id: row.decodes for row in piece_encoding.encode_and_decode(blank).collect()} == {1: False, 2: True}


def _pieces(word, starts):
    end = len(word)
    while end:
        yield word[starts[end] : end]
        end = starts[end]


def test_table_and_trie_encode_words_alike(spark):
    words = ["▁the", "▁iebezu", "日🙂x", "▁▁a", "zzzz"]
    vocabulary = read_vocabulary()
    listed = {row.word: list(row.ids) for row in piece_encoding.encode_words(spark.createDataFrame([(word,) for word in words], "word string"), vocabulary).collect()}
    for word, starts, _ in token_counts.Trie(vocabulary).walk(sorted(words)):
        assert piece_encoding._ids(*piece_encoding._id_bytes(vocabulary), word, starts) == b"".join(i.to_bytes(4, "little") for i in listed[word])


def test_languages_are_told_apart_on_held_out_texts(spark):
    says = {"en": "the house and the garden with that thing", "de": "das haus und der garten mit diesem ding"}
    rows = [(n, " ".join(says[lang].split()[n % 3 :]), lang) for n in range(80) for lang in says]
    rows = [(2 * n, *row[1:]) for n, row in enumerate(rows)] + [(1001, None, "en"), (1003, "123 !?", "de"), (1005, "the " * 3000 + "h" * 900, None)]
    found = by_id(language_id.label_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(found[n].lang_pred == lang for n, _, lang in rows if n < 1000)
    assert (found[1001].lang_pred, found[1003].lang_pred, found[1005].lang_pred) == ("und", "und", "en")
    assert all(row.held_out == (zlib.crc32(str(n).encode()) % 4 == 2) for n, row in found.items())


def test_forward_scores_sum_all_segmentations():
    vocabulary = read_vocabulary()
    finder = language_id.PieceFinder(vocabulary)
    chances = np.random.default_rng(3).random((finder.size, 2)) / finder.size

    def total(word):
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            pieces = ((start, vocabulary.pieces.get(word[start:end])) for start in range(end))
            ids = [(start, piece[1] if piece else finder.size - 1) for start, piece in pieces if piece or start == end - 1]
            sums.append(sum(sums[start] * chances[piece] for start, piece in ids))
        return np.log(sums[-1])

    words = ["▁the", "▁garden", "▁日🙂x", "▁", "▁" + "ab" * 15]
    assert np.allclose(language_id.forward_scores(finder, words, chances), [total(word) for word in words])


def test_scores_stay_between_0_and_1_however_much_was_learned(spark):
    vocabulary = read_vocabulary()
    chances = np.full((language_id.PieceFinder(vocabulary).size, 2), 0.5 / 10**13)
    chances[5] = 1
    docs = spark.createDataFrame([(1, "ⴰⴱⴳⴷ" * 100), (2, "the house")], "doc_id long, text string")
    rows = language_id.identify(docs, ["de", "en"], chances, vocabulary).collect()
    assert all(row.score == pytest.approx(0.5) for row in rows)


def test_exact_groups_of_many_rows_without_an_id(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("t "), (F.col("id") % 1000).cast("string")).alias("text"))
    assert exact_dedup.exact_groups(docs).where("kept and group_size = 3").count() == 1000


def test_very_long_runs_of_one_character_are_written_and_read_back(spark, tmp_path):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 30_000, "x" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = training_order.write_training_order(docs, tmp_path.as_uri(), length=512).collect()
    slots = [row.slot for row in sorted(rows, key=lambda row: row.sequence)]
    ids = training_order.read_slots(tmp_path.as_uri(), 0, len(rows), 512)[slots].ravel().tolist()
    tokens = {rank: token for token, rank in training_order.read_ranks(training_order.default_ranks()).items()}
    assert b"".join(tokens.get(i, b"\0") for i in ids).decode().rstrip("\0").split("\0") == texts


def test_training_order_holds_every_token_once(docs, tmp_path):
    folder = tmp_path.as_uri()
    manifest = sorted(training_order.write_training_order(docs, folder, length=16, shard_slots=8).collect(), key=lambda row: row.sequence)
    assert sorted(row.slot for row in manifest) == list(range(len(manifest)))
    ids = training_order.read_slots(folder, 0, len(manifest), 16, 8)[[row.slot for row in manifest]].ravel().tolist()
    ranks = training_order.read_ranks(training_order.default_ranks())
    tokens = {rank: token for token, rank in ranks.items()} | {len(ranks): b"\0"}
    texts = b"".join(tokens[i] for i in ids).decode().split("\0")
    assert sorted(filter(None, texts)) == sorted(filter(None, [*TEXTS, STORY, "no id"]))


def test_slots_are_a_permutation_that_the_key_changes():
    first, second = ([training_order.slot_of(n, 1000, key) for n in range(1000)] for key in "ab")
    assert sorted(first) == sorted(second) == list(range(1000)) and first != second
