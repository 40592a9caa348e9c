"""Token alignment against the tokenizer libraries and a comparison of all tokens, on texts made up for the test."""

import collections
import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketsnap.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
DRAW = np.random.default_rng(4)
LONG = " ".join("".join(DRAW.choice(list("aeionrst,.éß漢"), DRAW.integers(1, 12))) for _ in range(20_000))
TEXTS = [None, "", " ", "a", "It's  a test<|endoftext|>\n\n of </s> tokenizers \t x ", "naïve café 漢字 🙂🙂", "a▁b", "\x1c 　 y ", "\x00 z",
         LONG, LONG[:3000], LONG[:3000], "tab\t end\n", " two  leading", "<0x41> <unk>"]


def token_bytes():
    letters = alignment.letter_bytes()
    first = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))

    def a(text):
        found = first.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(letters[c] for c in piece)) for i, piece in zip(found.ids, found.tokens, strict=True)]

    def b(text):
        return [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
                for i in second.encode(text)]

    return a, b


def plain(text):
    """Groups and links of a text, from the tokens' byte ranges."""
    sides = [side(text) for side in token_bytes()] if text else [[], []]
    if any(b"".join(data for _, data in side) != (" " + (text or "")).encode() for side in sides):
        return [], []
    ends = [np.cumsum([len(data) for _, data in side]).tolist() for side in sides]
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = [([i for (i, _), end in zip(sides[0], ends[0], strict=True) if low < end <= high],
               [i for (i, _), end in zip(sides[1], ends[1], strict=True) if low < end <= high])
              for low, high in zip([0, *common[:-1]], common, strict=True)] if len(text) < 5000 else None
    ranges = [[(i, end - len(data), end) for (i, data), end in zip(side, e, strict=True)] for side, e in zip(sides, ends, strict=True)]
    found, low = [], 0
    for i, begin, end in ranges[0]:
        while ranges[1][low][2] <= begin:
            low += 1
        k = low
        while k < len(ranges[1]) and ranges[1][k][1] < end:
            found.append((i, ranges[1][k][0]))
            k += 1
    return groups, found


@pytest.fixture(scope="module")
def files():
    return (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes()


def test_correspondence_equals_a_comparison_of_all_tokens(spark, files):
    expected = [plain(text) for text in TEXTS]
    held = collections.Counter(pair for _, found in expected for pair in set(found))
    most = collections.Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id bigint, text string, run string").repartition(3)
    rows = {r["doc_id"]: r for r in alignment.correspondence(docs, *files).collect()}
    assert len(rows) == len(TEXTS)
    for i, (groups, found) in enumerate(expected):
        row = rows[i]
        assert (row["n_links"], row["n_best"], row["count_sum"]) == (
            len(found), sum(held[pair] == most[pair[0]] for pair in found), sum(held[pair] for pair in found)), TEXTS[i] and TEXTS[i][:30]
        if groups is not None:
            text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
            assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
    assert alignment.correspondence(docs.limit(0), *files).count() == 0
    for row in alignment.align(docs.where("length(text) < 5000 or text is null"), *files).collect():
        assert [(g["a"], g["b"]) for g in row["groups"]] == expected[row["doc_id"]][0]


def test_links_over_long_stretches():
    draw = np.random.default_rng(1)
    for n in (1, 2, 50, 3000):
        a = np.flatnonzero(np.append(draw.random(n) < 0.9, True)).tolist()
        b = np.flatnonzero(np.append(draw.random(n) < 0.9, True)).tolist()
        ends = sorted({*a, *b})
        assert alignment.links(a, b) == (np.searchsorted(a, ends).tolist(), np.searchsorted(b, ends).tolist())
