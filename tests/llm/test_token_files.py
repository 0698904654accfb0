import os

import numpy as np
from tokenizers import Tokenizer

from quire.llm import token_files

SCHEMA = "doc_id long, text string, ids string"


def test_files_hold_all_documents_in_order(table, spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World.", "", None, "it's  ÉTÉ \n\n<|endoftext|> 123", "word " * 5000, "a", "a"]
    rows = [(7 * i % 11, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    files, places = token_files.write_token_files(table(rows, SCHEMA), str(tmp_path / "t"), path, per_file=20_000)
    read = token_files.with_checksums(token_files.read_token_files(spark, files)).join(places, ["part", "place"]).orderBy("start").collect()
    encode = Tokenizer.from_file(path)
    start = 0
    for r, (i, text, _) in zip(read, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, len(ids), ids)
        start += len(ids)
    for f in files.collect():
        ids, mask = token_files.sequence(f.path, 0)
        assert len(ids) == len(mask) == token_files.LENGTH and (mask > 0).sum() == min(f.tokens, token_files.LENGTH)


def test_no_documents(table, spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, places = token_files.write_token_files(table([], SCHEMA), str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, files).collect() == places.collect() == []


def test_accented_words_go_straight_to_the_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = token_files.Encoder(path, 1)
    list(encode(["first words"]))
    whole, slow = encode._whole, []
    encode._whole = lambda pieces: slow.extend(pieces) or whole(pieces)
    text = "ÜBER Été!! straße$$$, l'été (x) 12 ŉ"
    found = np.frombuffer(next(encode([text])), "<u4").tolist()
    assert found == [*encode.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert sorted(slow) == sorted(["l'été", "(x)", "12", "ŉ"])
