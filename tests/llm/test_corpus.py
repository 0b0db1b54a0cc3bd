"""Corpus operators against plain statements of their results.

All texts are made up for the tests from a few invented words.
"""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ladderflow.llm import queries
from ladderflow.llm.decontamination import find_benchmark_passages
from ladderflow.llm.html_text import main_text
from ladderflow.llm.language import LanguageModel, with_language
from ladderflow.llm.line_dedup import remove_repeated_lines
from ladderflow.llm.packing import HarmonicPacker, pack_documents
from ladderflow.llm.simhash import near_duplicate_groups
from ladderflow.llm.substring_dedup import remove_repeated_passages
from ladderflow.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from ladderflow.llm.tokens import TextEncoder, WordCache, read_tokenizer
from ladderflow.llm.toxicity import fit_model, with_toxicity

from . import brute

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "ne", "sa", "Ti") for b in ("ra", "mo", "pé", "st", "x1", "")]
DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, spark):
    """Folder with documents (copies, near copies, shared passages, odd texts), items and vectors."""
    rng = random.Random(5)
    shared, items = prose(rng, 40), [prose(rng, n) for n in (30, 13, 5, 1)]
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += texts[:8] + [t + " end" for t in texts[8:16]] + [prose(rng, 20) + shared + prose(rng, 20) for _ in range(10)]
    texts += [prose(rng, 9) + items[0] + prose(rng, 900), items[1], items[2].upper(), "", None, " \n ", "one", prose(rng, 30_000)]
    docs = {3 * k: t for k, t in enumerate(texts)}
    benchmark = dict(enumerate(items)) | {10: None, 11: "", 12: items[0]}
    near = np.random.default_rng(3).normal(size=(40, 8))
    vectors = {k: v.tolist() for k, v in enumerate(np.r_[near, near[:20] + 0.05, near[:3]])}
    vectors |= {100: None, 101: [0.0] * 8, 102: [float("nan")] + [1.0] * 7, 103: [], 104: [1.0, 2.0]}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, None, "s", None) for k, t in docs.items()]
    spark.createDataFrame(rows, DOCUMENT).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(benchmark.items()), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>").write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return folder, docs, benchmark, vectors


def found(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_benchmark_passages(spark, corpus):
    folder, docs, items, _ = corpus
    got = found(queries.benchmark_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == brute.contamination(docs, items)


def test_repeated_passages(spark, corpus):
    folder, docs, *_ = corpus
    got = found(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == brute.passages(docs)


def test_repeated_lines(spark, corpus):
    folder, docs, *_ = corpus
    got = found(queries.repeated_lines(spark, folder), "doc_id", "text")
    assert {k: v[0] for k, v in got.items()} == brute.lines(docs)


def test_near_duplicates(spark, corpus):
    folder, docs, *_ = corpus
    assert found(queries.near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == brute.near_duplicates(docs)


def test_vector_links(spark, corpus):
    folder, *_, vectors = corpus
    assert found(queries.vector_links(spark, folder), "vec_id", "n_links", "component_id") == brute.vector_links(vectors)


def test_token_files_round_trip(spark, corpus):
    folder, docs, *_ = corpus
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    start, expected = 0, {}
    for doc in sorted(docs):
        ids = [*tokenizer.encode(docs[doc] or "", add_special_tokens=False).ids, 0]
        expected[doc] = (start, len(ids), brute.checksum(ids))
        start += len(ids)
    assert found(queries.token_file_digest(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_token_files_of_bounded_size(spark, tmp_path):
    """One part goes on over several files, and every document comes back in its place."""
    rng = random.Random(8)
    texts = {k: prose(rng, rng.randint(0, 60)) for k in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1)
    path, tokenizer = str(tmp_path / "files"), queries.tokenizer_file("byte_bpe_50k.json")
    write_token_files(docs, path, tokenizer, end_id=0, vocabulary=50_257, block_ids=500, file_blocks=3)
    blocks = [(r.part, r.file) for r in spark.read.parquet(path).select("part", F.input_file_name().alias("file")).collect()]
    assert max(blocks.count(b) for b in blocks) == 3  # blocks in a file
    assert len(set(blocks)) > len({part for part, _ in blocks})  # a part on several files
    start, encoder = 0, Tokenizer.from_file(tokenizer)
    for row in read_token_files(spark, path).orderBy("doc_id").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, [*encoder.encode(texts[row.doc_id], add_special_tokens=False).ids, 0])
        start += len(ids)
    write_token_files(docs.limit(0), path + "-none", tokenizer, end_id=0, vocabulary=50_257)
    assert read_token_files(spark, path + "-none").collect() == []


def test_packed_pieces_hold_every_id_once(spark, corpus):
    folder, docs, *_ = corpus
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    pieces = queries.packed_sequences(spark, folder).orderBy("doc_id", "start").collect()
    at, sequences = dict.fromkeys(docs, 0), {}
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in docs.items()}
    for p in pieces:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert (p.start, p.doc_tokens, p.ids_crc32) == (at[p.doc_id], len(ids[p.doc_id]), brute.checksum(own))
        at[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert at == {k: len(v) for k, v in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 203)
    packed = pack_ids(ids, bits)
    assert len(packed) == 26 * bits
    for a, b in ((0, 203), (0, 0), (7, 9), (8, 16), (100, 203)):
        assert unpack_ids(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_classes_leave_little_room():
    packer, rng = HarmonicPacker(0), random.Random(1)
    sizes = [rng.randint(1, 9000) for _ in range(500)]
    pieces = [p for k, n in enumerate(sizes) for p in packer.add(k, bytes(4 * n))] + list(packer.finish())
    used: dict[int, int] = {}
    for _, _, ids, _, sequence, _ in pieces:
        used[sequence] = used.get(sequence, 0) + len(ids) // 4
    assert sum(used.values()) == sum(sizes)
    assert sum(0 if n & (n - 1) == 0 else 4096 - n for n in used.values()) < 0.002 * sum(sizes)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(name):
    path, rng = queries.tokenizer_file(name), random.Random(2)
    parts = ["a", "B", "é", "'s", "  ", " ", "\n", "1", "!", "Σ", "́", "\x1c", "\xa0", "<|endoftext|>", "<|", "中", "x,", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    tokenizer, encoder = Tokenizer.from_file(path), TextEncoder(read_tokenizer(path), limit=50)
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together(name, monkeypatch):
    path, rng = queries.tokenizer_file(name), random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzéñÉİ"
    words = ["".join(rng.choices(letters, k=7)) + rng.choice(["", ",", ".\n", "!"]) for _ in range(4000)]
    text = " ".join(words).replace("\n ", "\n")
    tokenizer, encoder = Tokenizer.from_file(path), TextEncoder(read_tokenizer(path))
    calls, encode = [], WordCache.encode
    monkeypatch.setattr(WordCache, "encode", lambda cache, part: calls.append(part) or encode(cache, part))
    (ids,) = encoder.encode_all([text])
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    # Words with the letter İ are encoded alone.
    assert len(calls) < sum("İ" in w for w in words) + 100


def test_languages_and_toxicity_on_unseen_texts(spark):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "ro", "mi", "ta"], "bb": ["sch", "ung", "er", "ich"], "cc": ["ção", "lh", "em", "ar"]}

    def text(lang, n=60):
        return " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(n))

    known = [(text(k), k) for k in sounds for _ in range(60)]
    model = LanguageModel.fit([t.encode() for t, _ in known], [k for _, k in known])
    rows = [(k, text(lang), lang) for k, lang in enumerate([*sounds] * 20)] + [(900, None, "x"), (901, "", "x"), (902, "12 !?", "x"), (903, "½ ² ① Ⅷ", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, language string")
    got = {r.doc_id: r.language for r in with_language(docs, model).collect()}  # an input column of that name is replaced
    assert sum(got[k].lang == lang for k, _, lang in rows[:60]) >= 58
    assert all(got[k].lang == "und" and got[k].score == 0 for k in (900, 901, 902, 903))

    # Invented insults: one stem with endings that training never sees together.
    def sample(toxic, ends):
        words = text("aa", rng.randint(20, 200)).split()
        return " ".join(words + ["grumzok" + rng.choice(ends)] * toxic)

    labels = np.arange(300) % 2
    fitted = fit_model([sample(y, ["", "el", "isk"]).encode() for y in labels], labels)
    tests = [(k, sample(k % 2, ["ando", "um", "ix"])) for k in range(100)] + [(900, None), (901, "")]
    scores = {r.doc_id: r.toxicity for r in with_toxicity(spark.createDataFrame(tests, "doc_id bigint, text string"), fitted).collect()}
    assert sum((scores[k] >= 0.5) == k % 2 for k in range(100)) >= 95
    assert all(0 <= s <= 1 for s in scores.values())


def test_main_text():
    page = (
        "<html><head><title>t</title></head><body><nav><li>Home</li></nav><div class='cookie-notice'>We use, sadly, cookies.</div>"
        "<div><h1>Head</h1><p>First &amp; long\n paragraph, with<br>a break.<p>Second one, also long; it ends.</div>"
        "<script>x='</p>'</script><div id=comments><p>A reader says, well, a lot of things.</p></div><footer>(c) me.</footer>"
    )
    assert main_text(page) == "Head\n\nFirst & long paragraph, with a break.\n\nSecond one, also long; it ends."
    assert [main_text(p) for p in (None, "", "<p>", "plain", "<!-- open")] == ["", "", "", "plain", ""]


def test_left_out_blocks_end_without_end_tags():
    assert main_text("<article><p class='notice'>Note.<p>Text one, long.<p>Text two, long.</article>") == "Text one, long.\n\nText two, long."
    assert main_text("<ul><li class='ad'><p>Buy, now.<li>Entry one, long.<li>Entry two, long.</ul>") == "Entry one, long.\n\nEntry two, long."


LONG = "A long paragraph, made up of many words, with marks; it goes on, and on, until it ends here."


@pytest.mark.parametrize("inside", ["<ul>{}</ul>", "<table><tr>{}</table>", "<section><div>{}</div></section>"])
@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_short_nested_blocks_belong_to_the_article(around, inside):
    tag = "td" if "table" in inside else "li" if "ul" in inside else "p"
    entries = [f"entry {k}" for k in range(20)]
    nested = inside.format("".join(f"<{tag}>{e}</{tag}>" for e in entries))
    menu = "".join(f"<li>Menu {k}" for k in range(20))
    page = f"<body><div><ol>{menu}</ol></div><{around}><p>{LONG}</p>{nested}<p>{LONG}</p></{around}></body>"
    assert main_text(page).split("\n\n") == [LONG, *entries, LONG]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article></div>",
        "<div class='sidebar'><article>{}</article></div><ol>" + 20 * "<li>A, b." + "</ol>",
        "<form id='page'><div>{}</div></form>",
        "<article><section id='related-work'>{}</section></article>",
        "<div class='ad-box'>Buy, now, here.</div><article>{}</article><div id='comments'><p>I say, well, no.</p></div>",
    ],
)
def test_names_hide_only_what_stands_beside_the_article(page):
    own = f"<h2 id='share-prices'>Prices</h2><p>{LONG}</p><figure><img><figcaption>Caption</figcaption></figure><p>So <math><mi>x</mi></math> is.</p>"
    assert main_text(page.format(own)) == f"Prices\n\n{LONG}\n\nCaption\n\nSo x is."


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    items = spark.createDataFrame([], "item_id bigint, text string")
    path = queries.tokenizer_file("word_bpe_49k.json")
    for df in (
        find_benchmark_passages(empty, items),
        remove_repeated_lines(empty),
        remove_repeated_passages(empty),
        near_duplicate_groups(empty),
        pack_documents(empty, path, end_id=2),
    ):
        assert df.count() == 0
    long = "\n".join(f"row {k} of a made up text" for k in range(9))
    rows = [(1, long, "a", "x", 1), (1, long, "a", "x", 1), (1, "short", None, None, None), (None, long, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("lines_removed", F.lit("old"))
    cut = remove_repeated_lines(docs)
    assert sorted((r.doc_id or 0, len(r.text), r.lines_removed) for r in cut.collect()) == [(0, len(long), 0), (1, 0, 9), (1, 0, 9), (1, 5, 0)]
    assert [r.n_removed for r in remove_repeated_passages(docs).select("repeated_passages.n_removed").collect()] == [0] * 4
    assert near_duplicate_groups(docs).count() == 4


def test_pipeline(spark, corpus):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder, docs, *_ = corpus
    table = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit("aa"))
    labelled = tempfile.mkdtemp(prefix="ladderflow-corpus-")
    table.write.parquet(f"{labelled}/documents.parquet")
    os.symlink(f"{folder}/benchmark.parquet", f"{labelled}/benchmark.parquet")
    current = spark.read.parquet(f"{labelled}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, current, labelled)
        assert after.dtypes == current.dtypes
        current = after
    kept = {r.doc_id for r in current.select("doc_id").collect()}
    packed = {r.doc_id for r in pipeline.run(spark, labelled).select("doc_id").collect()}
    assert packed == kept and 0 < len(kept) < len(docs)


def test_documents_without_labels_stay(spark, corpus):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder, docs, *_ = corpus
    table = spark.read.parquet(f"{folder}/documents.parquet")
    assert table.where("lang is not null").isEmpty()
    kept = {r.doc_id for r in pipeline.keep_known_languages(spark, table, folder).collect()}
    assert kept == {k for k, t in docs.items() if t and any(c.isalpha() for c in t)}


def test_near_duplicates_go_row_by_row(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(8)
    one, two, three, four = (prose(rng, 300) for _ in range(4))
    near = one.replace(" ", "  ", 1)  # other text, same words
    rows = [(None, one), (None, near), (None, near), (None, two), (7, three), (7, four), (7, four), (8, four), (None, four)]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in rows], DOCUMENT)
    kept = sorted((r.doc_id or 0, " ".join(r.text.split())) for r in pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == sorted((k, " ".join(t.split())) for k, t in [(0, one), (0, two), (7, three), (7, four)])
