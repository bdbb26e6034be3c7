"""Tokenizers, their alignment and the repair of conversations against libraries and brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm import pieces
from rivulet.llm.alignment import align_tokenizers
from rivulet.llm.pieces import decode_pieces, encode_pieces, piece_tokenizer
from rivulet.llm.repair import COSTS, CUT_OFF, cheapest_edits, repair_conversations
from rivulet.llm.tokens import ByteTokenizer, byte_symbols

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["a b", "", None, " ", "  ", " lead", "two  spaces", "end ", "tab \t x", "nl \n x", "a\n b\r\n", "<|endoftext|> x", "x<s></s><unk><0x41>",
       "don't  's 's", "　x  y é", "x" * 5000, " " * 100 + "é" + " " * 31, "a▁b", "▁", "漢字 🙂\0", "​ x"]


def odd_texts(count: int) -> list[str | None]:
    draw = random.Random(3)
    return ODD + ["".join(draw.choices("aeinth  ▁é漢\n🙂1<s>.", k=draw.randint(1, 60))) for _ in range(count)]


def test_byte_ids_equal_the_library():
    texts = odd_texts(300)
    for plain in (False, True):
        library = Tokenizer.from_file(BYTES)
        library.encode_special_tokens = plain
        ids, counts = ByteTokenizer(BYTES, plain).encode(pa.array(texts))
        want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_piece_ids_and_texts_equal_the_library(spark, monkeypatch):
    texts, library = odd_texts(2000), SentencePieceProcessor(model_file=PIECES)
    rows = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = decode_pieces(encode_pieces(rows)).collect()
    want = [(i // 2, library.encode(t or "")) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, r.ids, r.text) for r in got) == sorted((i, ids, library.decode(ids)) for i, ids in want)
    # Forgotten words are encoded anew.
    tokenizer = pieces.PieceTokenizer(PIECES)
    monkeypatch.setattr(tokenizer._words, "_most", 50)
    for at in range(0, len(texts), 100):
        ids, _ = tokenizer.encode(pa.array(texts[at:at + 100]))
        assert ids.tolist() == [i for _, ids in want[at:at + 100] for i in ids]


def test_any_ids_decode_as_in_the_library():
    draw, tokenizer = random.Random(4), piece_tokenizer(PIECES)
    rows = [[draw.choice([draw.randrange(259), draw.randrange(259, 32000)]) for _ in range(draw.randint(0, 6))] for _ in range(500)]
    for row in rows:
        assert tokenizer.decode(np.array(row, np.uint32), np.array([len(row)])).to_pylist() == [tokenizer.library.decode(row)]


def brute_alignment(texts):
    """Tokens as byte ranges, linked by comparing every pair of ends."""
    byte, piece = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    byte.encode_special_tokens = True
    symbols = byte_symbols()

    def ends(parts):
        return np.cumsum([len(p) for p in parts]).tolist()

    links, rows = [], []
    for text in texts:
        a = byte.encode(" " + (text or ""), add_special_tokens=False).ids
        b = piece.encode(text or "")
        parts_a = [bytes(symbols[c] for c in byte.id_to_token(i)) for i in a]
        parts_b = [bytes([i - 3]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            links.append([])
            rows.append((0, 0, 0, ""))
            continue
        ends_a, ends_b = ends(parts_a), ends(parts_b)
        links.append([(x, y) for x, e in zip(a, ends_a, strict=True) for y, f in zip(b, ends_b, strict=True) if e == f])
        groups, last = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, es, strict=True) if last < e <= cut) for ids, es in ((a, ends_a), (b, ends_b))))
            last = cut
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*row[:3], len(doc), sum(counts[p] == most[p[1]] for p in doc), sum(counts[p] for p in doc), row[3])
            for row, doc in zip(rows, links, strict=True)]


def test_alignment_equals_brute_force(spark, monkeypatch):
    texts = [t for t in odd_texts(200) if len(t or "") < 1000] + ["The same words, the same words."] * 5
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, slice int").repartition(3)
    got = sorted(map(tuple, align_tokenizers(rows).collect()))
    assert got == [(i, *row) for i, row in enumerate(brute_alignment(texts))]
    assert align_tokenizers(rows.limit(0)).count() == 0


def brute_repair(codes: str) -> tuple[int, str]:
    """The least (cost, letters) over all edits, from the last turn back."""
    @cache
    def best(turn: int, told: str, inserts: int) -> tuple[float, str]:
        options = [(0, "")] if turn == len(codes) and (not told or told[-1] == "a") else []
        speaker = "a" if told.endswith("u") else "u"
        if inserts < 2:
            cost, rest = best(turn, (told + speaker)[-1:], inserts + 1)
            options.append((COSTS["I"] + cost, "I" + rest))
        if turn < len(codes):
            code = codes[turn]
            cost, rest = best(turn + 1, told, 0)
            options.append((COSTS["D"] + cost, "D" + rest))
            if code != "-":
                late = CUT_OFF * code.isupper()
                cost, rest = best(turn + 1, speaker, 0)
                options.append((COSTS["R"] + late + cost, "R" + rest))
                if code.lower() == speaker or (code.lower() == "s" and not told):
                    cost, rest = best(turn + 1, code.lower(), 0)
                    options.append((late + cost, "K" + rest))
        return min(options, default=(float("inf"), ""))
    return best(0, "", 0)


def test_edits_are_the_cheapest():
    draw = random.Random(5)
    for _ in range(1500):
        codes = "".join(draw.choices("uaUAsSxX-", k=draw.randint(0, 9)))
        assert cheapest_edits(codes) == brute_repair(codes), codes
    assert cheapest_edits("uA" * 30_000) == (30_000, "KK" * 30_000)
    assert cheapest_edits("uu-" * 20_000)[0] == 20_000 * 5


def test_repaired_conversations(spark):
    # Made-up turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"), (1, 5, "user", "Hi."), (1, 6, None, "Yes!"),
            (2, None, "user", None), (None, 3, "user", "Why?"), (None, 3, "user", "Why?")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id int, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (7, "KKKDD")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    assert (got[2].audit, got[2].cost, got[2].turns, got[2].gaps) == ("D", 3, [], 0)
    assert (got[None].audit, got[None].cost, [tuple(t) for t in got[None].turns]) == ("KDI", 5, [("user", "Why?"), ("assistant", "")])
    assert repair_conversations(table.limit(0)).count() == 0
