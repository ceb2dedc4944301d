import re

from parityflow.llm.license_scan import NOTICES, PHRASES, find_notices, notices, scan_licenses

SCHEMA = "doc_id long, text string, notices string"
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy"


def rows():
    texts = [
        None, "", "mit", "license", "MIT License", "xmit license", "mit licenses", "Mit\n\n*license* mit-license, MIT é license",
        "Apache apache license (GNU General\tPublic License) cc-by cc_by CC BY-NC cc", "gnu general public", "license",
        "é" * 50 + " cc by", "a\x00b mit\x00license", "filler words " * 20_000 + "apache license",
        f"intro. {MIT} of this", MIT.replace("hereby", "herebby").replace("charge", "chrge"), MIT[:40], "Released under teh MIT licence.",
        "x\n" + MIT.upper(), MIT + " " + MIT.replace("any", "an"),
    ]
    return [(i, t, "x") for i, t in enumerate(texts)]


def test_phrases_equal_brute_force(spark):
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows(), SCHEMA)).collect()}
    for doc_id, text, _ in rows():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = [
            (label, i) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert found[doc_id].n_words == len(words)
        assert sorted(map(tuple, found[doc_id].phrases)) == sorted(expected), text[:60]


def test_notices_are_found_with_few_edits(spark):
    found = {r.doc_id: [(n.label, n.word, n.words, n.edits) for n in r.notices] for r in scan_licenses(spark.createDataFrame(rows(), SCHEMA)).collect()}
    length = len(MIT.split())
    expected = {
        14: [("mit-text", 1, length, 0)],
        15: [("mit-text", 0, length, 2)],
        17: [("mit-notice", 0, 5, 3)],
        18: [("mit-text", 1, length, 0)],
        19: [("mit-text", 0, length, 0), ("mit-text", length, length, 1)],
    }
    assert {k: v for k, v in found.items() if v} == expected


def test_a_notice_is_found_whatever_stands_around_it():
    wanted = notices({MIT.lower(): "mit"})
    text = MIT.lower()
    for cut in range(1, 12):
        damaged = text[:cut] + text[cut + 2 :]
        expected = [f[3] for f in find_notices(f"other text {damaged}\n".encode(), wanted)]
        assert [f[3] for f in find_notices(f"{damaged}\n".encode(), wanted)] == expected == [2] or " " in text[cut : cut + 2]
    assert len([*find_notices(f"{text[2:]}\n{text[2:]} {text[2:]}\n".encode(), wanted)]) == 3


def test_notices_need_separate_pieces():
    assert all(len(text) > 15 and text == text.lower() for text in NOTICES)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
