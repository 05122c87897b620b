"""Token files and web archives: exact round trips."""

from __future__ import annotations

import hashlib
import re
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorlens.llm.token_files import Encoder, lasting_encoder, map_part, read_tokens, write_tokens
from factorlens.llm.warc import archived_records, read_archives, write_archives
from factorlens.session import work_path


def made_up_texts() -> list[str | None]:
    """Invented texts for the test, with unusual white space, special names and long runs."""
    return [
        "Hello  world", None, "", " ", "\n\n  a\n b\t\tc   d e  ", "it's we'll ' s 12 345 a1b2 <|endoftext|> x",
        "é日本語 テスト　。", "=" * 5000, "word " * 4000, "\x1c\x1d a\x85b", "tail space ", "\r\n\r\n", "🙂🙂 ok",
        "one,two one, two. \"three,\" four',five don't, é, x!?y ... ,z", "end,",
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files(spark, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(97 * i % 101, t, 0) for i, t in enumerate(made_up_texts() * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int")
    folder = work_path(spark, "tokens")
    parts = write_tokens(docs, folder, file, 2, parts=4).collect()
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_tokens(spark, folder).collect()}
    tokenizer, start, want = Tokenizer.from_file(file), 0, {}
    tokenizer.encode_special_tokens = True
    for doc, text, _ in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[doc] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    assert got == want
    ids, offsets, _ = map_part(parts[0].name, parts[0].kind)
    assert ids.dtype == np.uint16 and offsets.dtype == np.int64 and offsets[-1] == len(ids) == parts[0].n_tokens


def test_cutting_texts_into_pieces_changes_no_id():
    """Texts strung together at random from letters, signs and white space, made up for the test."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = Encoder(f.read(), 2)
    parts = [*"abéZß½²1.,'!%-(_~[` \n\t×÷ɏɐĀ漢😀\x00\x1c\x7f\x85\xa0\u3000", "  ", "\r\n", "'s", "'ll", "<|endoftext|>"]
    draw = random.Random(7)
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(5000)]
    ids, sizes = encoder.encode(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert found.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_an_encoder_goes_on_to_the_next_task_unless_its_task_failed():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with lasting_encoder(definition, 2) as first:
        want = first.encode(["some words", "more words"])
    with lasting_encoder(definition, 2) as again:
        assert again is first and " words" in again.known
        assert [x.tolist() for x in again.encode(["some words", "more words"])] == [x.tolist() for x in want]
    with lasting_encoder(definition, 3) as other_end:
        assert other_end is not first and other_end.encode([""])[0].tolist() == [3]
    with pytest.raises(RuntimeError), lasting_encoder(definition, 3) as failed:
        raise RuntimeError
    with lasting_encoder(definition, 3) as fresh:
        assert failed is other_end and fresh is not failed


def test_token_files_of_nothing_and_of_null_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for rows in ([], [(None, "a"), (None, None), (3, "b")]):
        folder = work_path(spark, "tokens")
        write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), folder, file, 2)
        assert sorted(r.doc_id for r in read_tokens(spark, folder).collect()) == sorted(-1 if r[0] is None else r[0] for r in rows)


def test_archives(spark):
    page = "<html>" + "".join(f"<p>line {i} é</p>\r\n\r\n" for i in range(60))
    html = [None, "", "short", "short", page, page, page + "x", "y" * 999, "y" * 999, "z" * 1000, "z" * 1000, *(f"{page}{i}" for i in range(300))]
    pages = spark.createDataFrame([(i, f"http://example.org/ {i}\n", h, "x") for i, h in enumerate(html)], "page_id bigint, url string, html string, record_type string")
    folder = work_path(spark, "archives")
    files = write_archives(pages, folder, archives=2).collect()
    assert sum(f.n_records for f in files) == len(html) and all(f.n_bytes < 40_000 for f in files)
    got = {r.page_id: r for r in read_archives(spark, folder).collect()}
    for i, text in enumerate(html):
        body, r = (text or "").encode(), got[i]
        last = max(k for k, other in enumerate(html) if other == text)
        revisit = len(body) >= 1000 and last != i
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to, r.html) == (("revisit", last, None) if revisit else ("response", None, text or ""))
    headers, _ = next(archived_records(files[0].name))
    assert headers["WARC-Type"] in ("response", "revisit") and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])


def test_archives_of_nothing_and_of_null_ids(spark):
    for rows in ([], [(None, "a" * 2000), (None, "a" * 2000), (1, None)]):
        folder = work_path(spark, "archives")
        write_archives(spark.createDataFrame(rows, "page_id bigint, html string"), folder)
        assert len(read_archives(spark, folder).collect()) == len(rows)
