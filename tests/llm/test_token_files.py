import os
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from titlebridge.llm import encoding
from titlebridge.llm.token_files import SequenceDataset, TokenFiles


def get_tokenizer_path(name="word_bpe_49k"):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_cached_encoder_matches_tokenizers_library(monkeypatch, name, word_by_word):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 20_000)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = encoding.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.word_by_word == word_by_word
    fragments = [
        *"  \t\n\v\f\r\x00\x1c\x85 ́ aAsΣİ1.,'\"😀中",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = Random(0)
    for batch_index in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(50)
        ]
        texts += [None, "a\x01b" * (batch_index % 5 == 0)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_documents_and_sequences_round_trip(spark, tmp_path, end_id):
    records = EDGE_CASE_ROWS + [
        (doc_id, f'"{generate_text(doc_id, doc_id)}"') for doc_id in range(100)
    ]
    folder = str(tmp_path / "out")
    TokenFiles.write(
        documents(spark, records),
        folder,
        get_tokenizer_path(),
        end_id,
        sequence_length=48,
        file_tokens=1000,
    )
    files = TokenFiles.open(spark, folder)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    starts, doc_ids, lengths, buffers = zip(
        *rows(files.documents(), "start", "doc_id", "n_tokens", "ids")
    )
    ids = [tuple(np.frombuffer(buffer, "<u4").tolist()) for buffer in buffers]
    encodings = tokenizer.encode_batch(
        [record[1] or "" for record in records], add_special_tokens=False
    )
    expected = [
        (record[0], (*encoded.ids, end_id))
        for record, encoded in zip(records, encodings)
    ]
    assert Counter(zip(doc_ids, ids)) == Counter(expected)
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert lengths == tuple(map(len, ids)) and starts == (0, *accumulate(lengths[:-1]))
    assert files.manifest.count() > 8

    dataset = SequenceDataset(folder)
    allocated_bytes = pa.total_allocated_bytes()
    views = list(dataset)
    assert pa.total_allocated_bytes() <= allocated_bytes and not any(
        view.flags.owndata for view, _ in views
    )
    assert {(len(view), len(mask)) for view, mask in views} == {(48, 48)}
    assert tuple(
        token for view, mask in views for token in view[mask.to_pylist()]
    ) == sum(ids, ())


def test_handles_empty_input_and_rejects_existing_folder(spark, tmp_path):
    assert (
        rows(
            TokenFiles.write(
                documents(spark, []), str(tmp_path / "out"), get_tokenizer_path(), 1
            ).documents()
        )
        == []
    )
    assert len(SequenceDataset(str(tmp_path / "out"))) == 0
    with pytest.raises(FileExistsError):
        TokenFiles.write(documents(spark, []), str(tmp_path), get_tokenizer_path(), 1)
