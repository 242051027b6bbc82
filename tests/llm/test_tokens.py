"""Encoding, packing and token files, against the tokenizers library itself."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pytest
from tokenizers import Tokenizer

from eventide.llm import packing, token_files
from eventide.llm.encoding import Encoder
from tests.llm.conftest import ODD

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def library_ids(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def as_list(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(vocabularies, name):
    rng = random.Random(7)
    texts = ["".join(rng.choice("ab é,.'\n \t  \x1c\x01 sSt1|ß") for _ in range(rng.randint(0, 30)))
             for _ in range(3000)] + [t for _, t, _ in ODD]
    path = f"{vocabularies}/{name}"
    got = Encoder(path, capacity=100).encode(pa.array(texts), 9).to_pylist()
    assert [as_list(x) for x in got] == library_ids(path, texts, 9)


def test_packed_sequences_hold_every_token_once(spark, odd_docs, no_docs, vocabularies):
    path = f"{vocabularies}/{FILES[0]}"
    pieces = packing.pack(odd_docs.repartition(3), path, end_id=2, length=16)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    line = [i for r in rows for i in as_list(r["ids"])]
    place = 0
    for r in rows:
        assert (r["sequence_id"], r["offset"]) == divmod(place, 16)
        assert r["length"] == len(r["ids"]) // 4
        place += r["length"]
    docs, own = [], []
    for i in line:
        own.append(i)
        if i == 2:
            docs.append(own)
            own = []
    assert sorted(docs) == sorted(library_ids(path, [t for _, t, _ in ODD], 2))
    whole = packing.sequences(pieces, pad_id=0, length=16).orderBy("sequence_id").collect()
    assert [i for r in whole for i in as_list(r["ids"])][:len(line)] == line
    assert {len(r["ids"]) for r in whole} == {64}
    assert packing.pack(no_docs, path, end_id=2).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, vocabularies, tmp_path):
    path = f"{vocabularies}/{FILES[1]}"
    files = token_files.write_token_files(odd_docs, f"file://{tmp_path}/out", path, end_id=0)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    order = sorted(ODD, key=lambda r: (r[0] is not None, r[0]))
    assert [r["doc_id"] for r in rows] == [d for d, *_ in order]
    want = library_ids(path, [t for _, t, _ in order], 0)
    assert [as_list(r["ids"]) for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(w) for w in want])[:-1].tolist()
    some = token_files.read_token_files(files, wanted=[5, 8]).collect()
    assert sorted(r["doc_id"] for r in some) == [5, 8]
    none = token_files.write_token_files(no_docs, f"file://{tmp_path}/none", path, end_id=0)
    assert token_files.read_token_files(none).count() == 0


def test_damaged_document_is_noticed(tmp_path):
    name = f"{tmp_path}/one.zst"
    writer = token_files.Writer(pafs.LocalFileSystem().open_output_stream(name, compression=None))
    writer.add(1, b"\1\0\0\0" * 50)
    writer.add(2, b"\2\0\0\0")
    writer.close()
    reader = token_files.Reader(pafs.LocalFileSystem().open_input_file(name))
    assert reader.document(1) == b"\2\0\0\0"
    reader.entries = reader.entries.copy()
    reader.entries["check"][0] += 1
    with pytest.raises(ValueError):
        reader.document(0)
