"""Operators on whole texts, held against plain single-process versions. All texts are made up for the test."""

import bisect
import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from ledgerloom.llm.components import Groups, connected_components
from ledgerloom.llm.cotraining import score_documents
from ledgerloom.llm.exact_copies import exact_copies
from ledgerloom.llm.feistel import permuted, read_records, write_training_order
from ledgerloom.llm.packing import WordEncoder, best_fit, pack_documents
from ledgerloom.llm.prefix_bpe import PrefixTable, TextEncoder, Vocabulary, encode_documents, read_ranks, round_trip
from ledgerloom.llm.repeated_spans import SuffixIndex, remove_repeats
from ledgerloom.llm.secrets import LEAST_COST, find_secrets, guess_cost, redact
from ledgerloom.llm.shingle_join import in_common, link_similar

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, hub long"


def words(seed: int, n: int) -> str:
    picks = np.random.default_rng(seed).integers(0, 500, n)
    return " ".join(f"w{p}é" if p % 9 == 0 else f"word{p}" for p in picks)


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, one very long text and shared passages."""
    base, passage = words(1, 300), words(2, 90)
    near = [base.replace(f"word{i}", "changed", 2) for i in range(40)]
    shared = [f"{words(100 + i, 60)} {passage} {words(200 + i, 50)}" for i in range(25)]
    return [None, "", " \n\t", "a", "A", "one two", "one two", base, base, base + "  ", *near, *shared, words(3, 30_000), "ab" * 900, "x y " * 400, "中文 \U0001f600 'll  don't\n\n 12³"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 else "en", "s", None, "k", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return frame(spark, texts)


@pytest.mark.parametrize("key_bytes", [32, 1])
def test_exact_copies(docs, texts, key_bytes):
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    expected = set()
    for bare, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {(i, keep, len(ids), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_copies(docs, key_bytes=key_bytes).collect()} == expected


def test_byte_pairs_round_trip_and_match_the_library(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})
    ids = {r.doc_id: r.ids for r in encode_documents(docs).collect()}
    for r in round_trip(docs).collect():
        expected = library.encode_ordinary(texts[r.doc_id] or "")
        assert ids[r.doc_id] == expected and r.n_tokens == len(expected)
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    odd = "a\x1cb\x85c  d　　e ́x"
    assert TextEncoder(path).encode(odd) == library.encode_ordinary(odd)


def test_appends_and_edits_keep_the_encoding():
    vocabulary = Vocabulary(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    text, rng = b"internationalisation of the unbelievable counterexamples" * 6, np.random.default_rng(5)
    table = PrefixTable(vocabulary, text[:50])
    table.append(text[50:])
    assert table.tokens() == PrefixTable(vocabulary, text).tokens() == vocabulary.merged(text)
    for _ in range(20):
        start = int(rng.integers(0, len(table.text) - 5))
        end, new = start + int(rng.integers(0, 5)), bytes(rng.choice(list(b"etaoin "), int(rng.integers(0, 6))))
        expected = table.text[:start] + new + table.text[end:]
        assert table.replace(start, end, new) <= len(expected)
        assert table.text == expected and table.last == PrefixTable(vocabulary, expected).last


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs, capacity=512).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        parts = [ids[s : s + 512] for s in range(0, len(ids), 512)]
        assert sorted(pieces[i]) == [(k, 512 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512


def test_new_words_are_tokenized_in_small_batches():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, sizes = WordEncoder(path), []
    library = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    letters = [chr(c) for c in range(65, 256) if chr(c).isalpha()]
    words = [a + b + mark for a in letters for b in letters[::9] for mark in ("", ".", "?", "&&", "7")]
    text = " ".join(words)
    assert encoder.encode([text]) == [np.array(library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()]
    assert max(sizes) <= 1000 < len(words)


def test_best_fit_uses_few_sequences():
    counts = {int(n): int(c) for n, c in zip(range(1, 101), np.random.default_rng(1).integers(0, 50, 100), strict=True)}
    runs = best_fit(counts, 100)
    used = collections.Counter()
    for length, _, times, sequences, first, offset in runs:
        for s in range(first, first + sequences):
            used[s] += times * length
            assert offset + times * length <= 100
    assert sum(used.values()) == sum(n * c for n, c in counts.items()) and max(used.values()) <= 100
    gaps = []  # plain best fit, one piece at a time
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        at = bisect.bisect_left(gaps, length)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 100) - length)
    assert len(used) <= len(gaps)


def test_repeated_spans(docs, texts):
    seen, hits = {}, collections.defaultdict(set)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        for s in range(len(raw) - 399):
            d, p = seen.setdefault(raw[s : s + 400], (i, s))
            if (d, p) != (i, s):
                hits[i].add(s)
                hits[d].add(p)
    for r in remove_repeats(docs).collect():
        raw = (texts[r.doc_id] or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for s in hits[r.doc_id]:
            gone[s : s + 400] = True
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone[:-1]])
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), gone.sum(), (np.diff(np.r_[False, gone].astype(int)) == 1).sum()), r.doc_id
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_suffix_runs_merge_when_equal(spark):
    index, found = SuffixIndex(), set()
    for batch in ([1, 2], [2, 3], [4, 4], [9, 1], [5]):
        found |= {r.key for r in index.add(spark.createDataFrame([(k,) for k in batch], "key long")).collect()}
    assert found == {1, 2, 4} and [size for size, _ in index.levels] == [4, 1]


def test_similar_documents(docs, texts):
    lower = {c: c + 32 for c in range(65, 91)}
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    groups = Groups()
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                groups.join(a, b)
    assert {tuple(r) for r in link_similar(docs, bucket_keys=5000).collect()} == {(i, len(s), groups.find(i)) for i, s in enumerate(sets)}


def test_prefix_tree_overlaps():
    rng = np.random.default_rng(3)
    for _ in range(40):
        sets = [np.sort(rng.choice(40, rng.integers(1, 30), replace=False)).astype(np.uint64) for _ in range(30)]
        sizes = [len(s) for s in sets]
        expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, sets[0])) >= 60 * len(np.union1d(s, sets[0]))]
        assert sorted(in_common(sets[0], sets, sizes, sizes[0], 60)) == expected


def test_components(spark):
    rng = np.random.default_rng(2)
    pairs = [*map(tuple, rng.integers(0, 400, (250, 2)).tolist()), *((1000, i) for i in range(1001, 1400)), *((i, i + 1) for i in range(2000, 2060)), (None, 3)]
    groups = Groups()
    for a, b in pairs:
        if a is not None and a != b:
            groups.join(a, b)
    assert {tuple(r) for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()} == {(i, groups.find(i)) for i in groups.parent}


def test_secrets(spark):
    # Invented credentials.
    text = 'é password: token: abcdefgh API-KEY apiKey = "zx9Q_kk1" AKIA' + "Z9" * 9 + " " + "0af3" * 8 + " credential: Xk93!vTq#8zLw2 auth: password123"
    got = find_secrets(frame(spark, [text, None, "", "token=abc", "nothing here"])).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex, r.n_guess) for r in got] == [(1, 1, 1, 1), *[(0, 0, 0, 0)] * 4]
    assert [text[int(s):int(e)] for _, s, e in (x.split(":") for x in got[0].spans.split(","))][0] == 'apiKey = "zx9Q_kk1'
    assert got[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert "Xk93" not in redact(text) and "password123" in redact(text)
    assert guess_cost("password1999") < guess_cost("qwertyuiop77") < guess_cost("kV9#xQ2!mZ7p")


@pytest.mark.parametrize(
    "text, masked",
    [
        # Invented credentials.
        ("pwd: xK9#vQ2m.", "pwd: [secret]"),
        ("password: aB#9xK!2", "password: [secret]"),
        ('password="aB3;xK9#qL2!vM7" x', 'password="[secret]" x'),
        ("pwd: aB3;xK9#qL2!vM7, x", "pwd: [secret], x"),
        ("password: Summer#Zq9! x", "[secret] x"),
        ("password: Summer#1 x", "[secret] x"),
        ("Server=x;Pwd=abc;Database=customers", "Server=x;Pwd=abc;Database=customers"),
        ("auth: required, pwd: Summer2024!", "auth: required, pwd: Summer2024!"),
        ("Auth: Elizabeth Montgomery", "Auth: Elizabeth Montgomery"),
        ("Credential: professional engineer", "Credential: professional engineer"),
        ("Bypass: roundabout, dbpass=xK9#vQ2m", "Bypass: roundabout, dbpass=[secret]"),
        ("auth: 'qhzkwvjxpt'", "auth: '[secret]'"),
    ],
)
def test_whole_values_are_masked(text, masked):
    assert redact(text) == masked


def test_random_values_of_eight_characters_are_secrets():
    pick = np.random.default_rng(5)
    for alphabet in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "".join(map(chr, range(33, 127)))):
        values = ["".join(pick.choice(list(alphabet), 8)) for _ in range(500)]
        assert np.mean([guess_cost(v) >= LEAST_COST for v in values]) > 0.9


def test_training_order(spark, docs, scratch):
    for size in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(size), size, 7)) == list(range(size))
    rows = write_training_order(docs, length=64, shard_rows=100, folder=scratch).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    folder = scratch.removeprefix("file:")
    shards = {int(f[5:10]): open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.startswith("part-")}
    for r in rows:
        assert zlib.crc32(read_records(shards[r.shard], 64, r.record)[0].tobytes()) == r.tokens_crc32


def test_quality_on_held_out_documents(spark):
    # Invented insults and layouts stand for bad documents.
    texts = [words(i, 80) + (" blockhead" if i % 4 == 0 else "") if i % 5 else "BUY!! NOW!! " * 20 for i in range(600)]
    good = [int(i % 5 != 0 and i % 4 != 0) for i in range(600)]
    labels = spark.createDataFrame([(i, g, 0) for i, g in enumerate(good) if i < 400], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in score_documents(frame(spark, [*texts, None, ""]), labels).collect()}
    assert len(got) == 602 and np.mean([got[i] == bool(good[i]) for i in range(400, 600)]) > 0.95
    assert all(r.kept for r in score_documents(frame(spark, texts[:5]), labels.limit(0)).collect())


def test_pipeline_stages_decide_by_row(spark):
    # Repeated and missing identifiers are put in on purpose.
    one, two, three, four = (words(i, 120) for i in range(50, 54))
    rows = [(1, one), (1, one), (2, two), (2, three), (3, two), (None, four), (None, four), (4, three + " end"), (5, words(60, 80))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    copies = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert copies.columns == docs.columns
    assert sorted(r.text for r in copies.collect()) == sorted({t for _, t in rows})
    alike = [r.text for r in corpus_pipeline.keep_one_alike(spark, docs, "").collect()]
    assert len(alike) == 5 and {one, two, four} < set(alike)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_copies, round_trip, remove_repeats, link_similar, find_secrets, pack_documents, write_training_order):
        assert operator(none).collect() == [], operator.__name__
