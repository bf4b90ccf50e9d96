import os
import zlib
from collections import defaultdict

import numpy as np
from helpers import frame, prose
from tokenizers import Tokenizer

from orderlens.llm import packing
from orderlens.llm.packing import END, fill_windows, pack_documents
from orderlens.llm.tokens import DEFAULT_FILE, Encoder, read_vocabulary

TEXTS = [None, "", "a", " two  spaces\n\n\tand tabs ", "don't <|endoftext|> stop", "ñandú 東京 🙂 12345!!", "x" * 5000, prose(1, 3000), *(prose(i, 20 + 9 * i) for i in range(60))]


def ids_of(text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_vocabulary_library():
    encoder = Encoder(read_vocabulary())
    assert all(encoder.ids(t or "").tolist() == ids_of(t) for t in TEXTS)


def test_every_id_is_packed_once(spark):
    docs = frame(spark, [(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 0)], "doc_id long, text string, length int")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array([*ids_of(text), END], "<u4")
        copies, place = (2 if i == 3 else 1), 0
        for r in sorted(pieces[i], key=lambda r: r.start)[::copies]:
            assert (r.start, r.doc_tokens, r.ids_crc32) == (place, len(ids), zlib.crc32(ids[r.start : r.start + r.length].tobytes()))
            place += r.length
        assert place == len(ids)
    for rows in sequences.values():
        place = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place <= 1024
    assert sum(r.length for rows in sequences.values() for r in rows) > 0.93 * 1024 * len(sequences)
    assert pack_documents(docs.limit(0)).collect() == []


def test_windows_hold_texts_on_the_same_subject():
    rng = np.random.default_rng(0)
    rests = [rng.integers(100 * (i % 4) + 1, 100 * (i % 4) + 100, 200) for i in range(40)]
    windows = list(fill_windows(rests, np.ones(401), 200.0, 1000))
    assert [len({k % 4 for k, _, _ in w}) for w in windows] == [1] * 8


def test_related_texts_meet_across_many_shards(spark, monkeypatch):
    """Made-up texts on 40 subjects, far more than a shard holds; half of each text's words are common to all."""
    monkeypatch.setattr(packing, "SHARD_ROWS", 100)
    rng = np.random.default_rng(4)
    words = lambda subject: " ".join(f"{rng.integers(100)} {chr(0x4E00 + 30 * subject + rng.integers(30))}" for _ in range(60))
    docs = frame(spark, [(i, words(i % 40)) for i in range(1600)] + [(i, "copy " * 50) for i in range(2000, 2400)], "doc_id long, text string")
    windows = defaultdict(list)
    rows = pack_documents(docs).collect()
    for r in rows:
        windows[r.sequence_id].append(r.doc_id)
    assert len({s >> 24 for s in windows}) > 15 and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    pairs = [a % 40 == b % 40 for w in windows.values() for a, b in zip(w, w[1:]) if max(a, b) < 2000]
    assert np.mean(pairs) > 0.7
