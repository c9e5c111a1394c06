"""Corpus jobs over whole stored tables against their row-by-row results."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter

import plain
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crease.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    """The small tables, and the ones with nulls and repeated rows."""
    return f"{data_root}/{request.param}"


def rows(folder: str, table: str, *columns: str) -> list[tuple]:
    data = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*(data[c].to_pylist() for c in columns)))


def same(found, expected: list[tuple]) -> None:
    missing = Counter(expected)
    missing.subtract(Counter(map(tuple, found.collect())))
    assert not {row: n for row, n in missing.items() if n}


def test_near_duplicate_documents(spark, folder):
    docs = [r for r in rows(folder, "documents", "doc_id", "text") if r[0] is not None]
    found = queries.near_duplicate_documents(spark, folder)
    assert found.count() == len(rows(folder, "documents", "doc_id"))
    same(found.where("doc_id is not null"), plain.near_duplicates(docs))


def test_near_duplicate_embeddings(spark, folder):
    vectors = rows(folder, "embeddings", "vec_id", "embedding", "label")
    found = queries.near_duplicate_embeddings(spark, folder)
    assert found.count() == len(vectors)
    same(found.where("vec_id is not null"),
         plain.near_vectors([v for v in vectors if v[0] is not None]))


def test_benchmark_contamination(spark, folder):
    same(queries.benchmark_contamination(spark, folder), plain.contamination(
        rows(folder, "documents", "doc_id", "text"), rows(folder, "benchmark", "item_id", "text")))


def test_personal_data(spark, folder):
    expected = []
    for doc, text in rows(folder, "documents", "doc_id", "text"):
        spans = plain.personal_data(text)
        expected.append((doc, *(sum(s[0] == kind for s in spans) for kind in (
            "email", "ip", "card", "phone")), plain.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans))))
    found = queries.personal_data_spans(spark, folder)
    same(found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"), expected)


def test_licence_notices(spark, folder):
    found = queries.license_notices(spark, folder)
    same(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"),
         [(doc, *plain.licences(text)) for doc, text in rows(folder, "documents", "doc_id", "text")])
    for row in found.collect():
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_token_digests(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = []
    for doc, text in rows(folder, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, len(ids), plain.sha256(struct.pack(f"<{len(ids)}I", *ids)),
                         plain.sha256(tokenizer.decode(ids, skip_special_tokens=False))))
    same(queries.token_digests(spark, folder), expected)


def test_archived_pages(spark, folder):
    pages = rows(folder, "pages", "page_id", "html")
    payloads = [(page, (html or "").encode()) for page, html in pages]
    first = {}
    for page, payload in payloads:
        if page is not None and len(payload) >= 100:
            first[payload] = min(first.get(payload, page), page)
    expected = []
    for page, payload in payloads:
        original = first.get(payload, page)
        expected.append((page, len(payload), plain.sha256(payload),
                         "response" if original == page else "revisit",
                         None if original == page else original))
    same(queries.archived_pages(spark, folder), expected)


def test_url_verdicts(spark, folder):
    expected = []
    for page, url in rows(folder, "pages", "page_id", "url"):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].translate(plain.LOWER), rest[end:].split("?")[0].split("#")[0]
        fitting = [(len(domain + prefix), domain + prefix, verdict)
                   for verdict, domain, prefix in queries.URL_RULES
                   if f".{host}".endswith(f".{domain}") and path.startswith(prefix)]
        expected.append((page, host, path, *(max(fitting)[1:] if fitting else (None, None))))
    found = queries.url_verdicts(spark, folder).collect()
    assert {r["verdict"] for r in found} <= {"allow", "block"}
    # Where no rule decides, the models' verdict is free.
    assert Counter(expected) == Counter(
        (r["page_id"], r["host"], r["path"], r["rule"], r["verdict"] if r["rule"] else None)
        for r in found)


def test_shuffled_shards(spark, folder):
    docs = rows(folder, "documents", "doc_id", "text")
    found = queries.shuffled_shards(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (doc, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for doc, text in docs)
    slots = {shard: [] for shard in range(24)}
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxicity_scores_rank_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller tables hold out only a few toxic documents
    toxic = dict(rows(folder, "labels", "doc_id", "toxic"))
    found = queries.toxicity_scores(spark, folder).collect()
    assert len(found) == len(rows(folder, "documents", "doc_id"))
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    held = [(r["score"], toxic.get(r["doc_id"])) for r in found if r["held_out"]]
    bad, good = ([s for s, t in held if t == kind] for kind in (1, 0))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert wins / (len(bad) * len(good)) > 0.9
