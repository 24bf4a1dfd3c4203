"""Byte-pair encoding and tokenizer alignment against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricelens.llm import alignment, byte_pairs

# made up for the tests: ordinary words beside markers of tokenizers, odd white space and other scripts
TEXTS = [
    "The quick brown fox, it's 1234 metres away.", "the  quick\n\n brown\tfox ", "<|endoftext|> <s> </s> <0x41> ", "ÀÉ ñandú straße", "水在高山上 沸点 ที่นี่",
    "😀😀 ‍ é", "a\x00b", "▁under ▁ score", "   ", "x" * 5000, "ab" * 700 + "a", " " * 300, None, "",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ranks(folder):
    return (folder / "byte_bpe_multi_50k.tiktoken").read_text()


def plain_encoding(encoder):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=encoder.whole, special_tokens={})


def test_ids_equal_the_library(ranks):
    encoder = byte_pairs.BytePairEncoder(ranks, most_characters=2000)
    rng = random.Random(1)
    alphabets = "ab", "aaab", "абвгдежз", "ที่นี่ไหนครับ", " \n\t", "0123", "éñüßabcdefgh", "=-_*"
    texts = TEXTS + ["".join(rng.choice(a) for _ in range(n)) for a in alphabets for n in (1, 3, 9, 40, 257, 1500) for _ in range(5)]
    plain = plain_encoding(encoder)
    found = encoder.encode(texts)
    assert [f.tolist() for f in found] == [plain.encode_ordinary(t or "") for t in texts]
    assert [encoder.decode(f) for f in found] == [(t or "").encode() for t in texts]


def test_lower_ranks_that_a_merge_opens():
    """After ``ab`` merges, ``abc`` is the better pair, before the next ``ab`` is due."""
    import base64

    tokens = [*(bytes([b]) for b in range(256)), b"abc", b"ca", b"bca", b"ab", b"aa", b"aaaa", b"cab"]
    encoder = byte_pairs.BytePairEncoder("\n".join(f"{base64.b64encode(t).decode()} {i}" for i, t in enumerate(tokens)))
    plain = plain_encoding(encoder)
    rng = random.Random(2)
    texts = ["".join(rng.choice("abc") for _ in range(n)) for n in (*range(2, 30), 300, 400) for _ in range(20)]
    assert [f.tolist() for f in encoder.encode(texts)] == [plain.encode_ordinary(t) for t in texts]


def test_encoded_table(spark, ranks):
    rows = [(i, t, "old", "x") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, encoded string")
    found = byte_pairs.encode(docs, ranks, decoded=True)
    assert found.columns == [*docs.columns, "decoded"]
    plain = plain_encoding(byte_pairs.BytePairEncoder(ranks))
    expected = Counter((d, tuple(plain.encode_ordinary(t or "")), (t or "").encode(), e) for d, t, _, e in rows)
    assert Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded), r.encoded) for r in found.collect()) == expected
    again = byte_pairs.decode(found.drop("decoded"), ranks)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in again.collect())
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def plain_alignment(text, a, b, a_piece, b_piece):
    """Groups and links by walking over both token lists."""
    ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
    pieces = b.encode(text) if text else []
    whole = (" " + (text or "")).encode()
    if b"".join(map(a_piece, ids)) != whole or b"".join(map(b_piece, pieces)) != whole:
        return [], []
    ends = lambda tokens, piece: [len(b"".join(map(piece, tokens[: i + 1]))) for i in range(len(tokens))]
    a_ends, b_ends = ends(ids, a_piece), ends(pieces, b_piece)
    links = [(x, y) for x, e in zip(ids, a_ends, strict=True) for y, f in zip(pieces, b_ends, strict=True) if e == f]
    cuts = [0, *sorted({*a_ends} & {*b_ends})]
    within = lambda tokens, stops, low, high: [t for t, s in zip(tokens, stops, strict=True) if low < s <= high]
    return [(within(ids, a_ends, *c), within(pieces, b_ends, *c)) for c in zip(cuts, cuts[1:], strict=False)], links


def test_alignment_matches_plain_walk(spark, folder):
    texts = [t if t is None else t[:400] for t in TEXTS] + [TEXTS[0]] * 40 + ["quick fox", "it's the fox"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 2), (None, "fox", 3)]
    bpe, model = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    a, b = Tokenizer.from_str(bpe), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    codes = alignment.byte_level_codes()
    a_piece = lambda i: bytes(codes.get(c, 0) for c in a.id_to_token(i))
    b_piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    plain = {t: plain_alignment(t, a, b, a_piece, b_piece) for t in {t for _, t, _ in rows}}
    counts = Counter(link for _, t, _ in rows for link in plain[t][1])
    most = {}
    for (_, piece), n in counts.items():
        most[piece] = max(n, most.get(piece, 0))
    written = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)

    def measures(d, t):
        groups, links = plain[t]
        sums = sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links)
        return d, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), *sums, written(groups)

    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int")
    found = alignment.align_documents(docs, bpe, model)
    assert Counter(map(tuple, found.collect())) == Counter(measures(d, t) for d, t, _ in rows)
    assert sum(bool(links) for _, links in plain.values()) > 8
    assert alignment.align_documents(docs.limit(0), bpe, model).count() == 0
