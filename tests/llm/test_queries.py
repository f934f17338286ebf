"""The digests that the queries return, against plain Python over a small table with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.bpe import read_tokenizer

from .test_cover_tree import plain_links
from .test_collocations import plain_collocations
from .test_lexical_search import plain_ranking
from .test_simhash import plain_components, plain_fingerprint

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


def rows(spark, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{FOLDER}/{table}.parquet").select(*columns).collect()]


@pytest.fixture(scope="module")
def documents(spark):
    return rows(spark, "documents", "doc_id", "text")


def same(query, columns, want):
    got = [tuple(r) for r in query.select(*columns).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_contaminated_documents(spark, documents):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item_id, text in rows(spark, "benchmark", "item_id", "text"):
        item = words(text)
        for k in range(max(len(item) - 9, 1) if item else 0):
            windows.setdefault(tuple(item[k:k + 10]), set()).add(str(item_id))
    sizes, want = {len(w) for w in windows}, []
    for doc_id, text in documents:
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(found) - size + 1):
                if (window := tuple(found[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    items |= windows[window]
        want.append((doc_id, len(found), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    same(queries.contaminated_documents(spark, FOLDER), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], want)


def test_token_ids(spark, documents):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoded, in_files, start = [], [], 0
    for doc_id, text in sorted(documents, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        encoded.append((doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids, skip_special_tokens=False))))
        in_files.append((doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        start += len(ids) + 1
    same(queries.encoded_documents(spark, FOLDER), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], encoded)
    same(queries.token_file_documents(spark, FOLDER), ["doc_id", "start", "n_tokens", "ids_crc32"], in_files)


def test_archived_pages(spark):
    pages, first, want = sorted(rows(spark, "pages", "page_id", "html")), {}, []
    for page_id, html in pages:
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        original = first.setdefault(digest, page_id) if len(payload) >= 100 else page_id
        want.append((page_id, len(payload), digest, *(("response", None) if original == page_id else ("revisit", original))))
    same(queries.archived_pages(spark, FOLDER), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], want)


def test_sharded_documents(spark, documents):
    found = queries.sharded_documents(spark, FOLDER).collect()
    want = sorted((doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc_id, text in documents)
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    held = Counter(r.shard for r in found)
    assert sorted(held) == list(range(16)) and max(held.values()) - min(held.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(shard, slot) for shard in range(16) for slot in range(held[shard])]
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}


def test_edited_fingerprints(spark, documents):
    texts = [(doc_id, text or "") for doc_id, text in sorted(documents, key=lambda r: r[0])]
    want = []
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        want.append((doc_id, len(text), sha256(text[:len(text) - n] + following[:n])))
    found = queries.edited_fingerprints(spark, FOLDER)
    same(found, ["doc_id", "n_chars", "edited_sha256"], want)
    prints = {}
    for r in found.collect():
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert prints.setdefault(dict(texts)[r.doc_id], r.fingerprint) == r.fingerprint


def test_near_duplicate_documents(spark, documents):
    ordered = sorted(documents)
    prints = [plain_fingerprint(text) for _, text in ordered]
    want = [(doc_id, f"{p:016x}", ordered[root][0]) for (doc_id, _), p, root in zip(ordered, prints, plain_components(prints))]
    same(queries.near_duplicate_documents(spark, FOLDER), ["doc_id", "fingerprint", "component_id"], want)


def test_linked_vectors(spark):
    want = [(vec_id, links, component, vec_id == component) for vec_id, links, component in plain_links(rows(spark, "embeddings", "vec_id", "embedding"))]
    same(queries.linked_vectors(spark, FOLDER), ["vec_id", "n_links", "component_id", "kept"], want)


def test_language_collocations(spark):
    want = plain_collocations(rows(spark, "documents", "text", "lang"))
    same(queries.language_collocations(spark, FOLDER), ["lang", "rank", "phrase", "a", "l", "r", "n", "score"], want)


def test_benchmark_neighbours(spark, documents):
    want = plain_ranking(documents, rows(spark, "benchmark", "item_id", "text"))
    same(queries.benchmark_neighbours(spark, FOLDER), ["item_id", "rank", "doc_id", "score"], want)


def test_scored_documents(spark, documents):
    ids = sorted(doc_id for doc_id, _ in documents)
    good, toxic = (q(spark, FOLDER).collect() for q in (queries.document_quality, queries.toxic_documents))
    assert sorted(r.doc_id for r in good) == sorted(r.doc_id for r in toxic) == ids
    assert all(0 <= r.score <= 1 for r in good + toxic)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in toxic)
