"""Archive files on the level of their bytes, and pages without ids.  The pages are made up."""

import struct

import zstandard

from crease.llm import warc

SCHEMA = "page_id long, url string, html string"


def test_each_record_is_a_frame_that_needs_the_leading_dictionary(spark, tmp_path):
    pages = [(n, f"http://site.com/{n}", f"<html><title>Report {n}</title><p>{n * 7919} people came to "
              f"the {n * 31 % 97}th meeting of the council</p></html>") for n in range(600)]
    folder = tmp_path / "archives"
    assert warc.write_archives(spark.createDataFrame(pages, SCHEMA), str(folder)) == 600
    seen = set()
    for file in folder.glob("*.warc.zst"):
        content = file.read_bytes()
        magic, size = struct.unpack("<II", content[:8])
        assert magic == 0x184D2A5D and size > 0
        known = zstandard.ZstdCompressionDict(content[8:8 + size])
        at = 8 + size
        while at < len(content):
            assert zstandard.get_frame_parameters(content[at:]).dict_id == known.dict_id()
            one = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
            record = one.decompress(content[at:])
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            seen.add(record.split(b"\r\n\r\n")[2])
            at = len(content) - len(one.unused_data)
    assert seen == {html.encode() for _, _, html in pages}


def test_pages_without_ids(spark, tmp_path):
    known, unknown = "a known page " * 20, "a page that no id names " * 20
    pages = [(None, "u", known), (4, "u", known), (9, None, known), (None, "v", unknown),
             (None, "v", unknown), (None, None, None)]
    warc.write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found) == [
        ("4", "response", None, len(known)), ("9", "revisit", 4, len(known)),
        ("None", "response", None, 0), ("None", "response", None, len(unknown)),
        ("None", "response", None, len(unknown)), ("None", "revisit", 4, len(known))]
